-- The 20 busiest inventors, including those without a name or a country.
WITH link_counts AS (
    SELECT inventor_id, count(patent_id) AS patent_count
    FROM patent_inventors
    GROUP BY inventor_id
)
SELECT inventor_id, name, country, patent_count
FROM link_counts JOIN inventors USING (inventor_id)
ORDER BY patent_count DESC, inventor_id
LIMIT 20
