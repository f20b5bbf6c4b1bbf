SELECT inventor_id, name AS top_inventor, country, patent_count AS inventor_patents,
       (sum(patent_count) OVER (PARTITION BY country))::BIGINT AS country_total
FROM ${inventor_counts}
WHERE name IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY patent_count DESC, inventor_id) = 1
ORDER BY country_total DESC, country
LIMIT 20
