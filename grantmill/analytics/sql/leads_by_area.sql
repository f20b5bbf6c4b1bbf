-- Lead inventors per country and primary technology area.
SELECT country, technology_area, count(*) AS patents
FROM ${inventor_links}
JOIN ${clean_inventors} USING (inventor_id)
JOIN ${primary_cpc} USING (patent_id)
WHERE inventor_sequence = 0 AND country IS NOT NULL
GROUP BY ALL
