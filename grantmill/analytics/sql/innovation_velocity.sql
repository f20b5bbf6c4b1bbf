SELECT name, count(*) FILTER (year >= 2015) AS recent_patents,
       count(*) FILTER (year BETWEEN 2000 AND 2014) AS historical_patents,
       round_even(recent_patents / greatest(historical_patents, 1) * 100, 0) / 100 AS velocity_ratio
FROM ${company_links}
JOIN ${clean_patents} USING (patent_id)
JOIN ${clean_companies} USING (company_id)
WHERE name IS NOT NULL
GROUP BY name
HAVING recent_patents >= 50
ORDER BY velocity_ratio DESC, name
LIMIT 20
