WITH portions AS (
    SELECT year, country, patent_id, 1 / count(*) OVER (PARTITION BY patent_id) AS portion
    FROM ${team_members}
    JOIN ${clean_inventors} USING (inventor_id)
    JOIN ${clean_patents} USING (patent_id)
    WHERE country IS NOT NULL AND year BETWEEN 1976 AND 2025
)
SELECT year, country, sum(portion) AS fractional_patents, count(DISTINCT patent_id) AS whole_patents
FROM portions
GROUP BY ALL
