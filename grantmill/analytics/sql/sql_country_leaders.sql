SELECT inventor_id, name AS top_inventor, country, patent_count AS inventor_patents,
       (sum(patent_count) OVER (PARTITION BY country))::BIGINT AS country_total
FROM ${inventor_counts}
WHERE country IS NOT NULL
QUALIFY patent_count = max(patent_count) OVER (PARTITION BY country)
ORDER BY country_total DESC, country, inventor_id
LIMIT 20
