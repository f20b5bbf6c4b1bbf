WITH uses AS (
    SELECT DISTINCT patent_id, year,
           lower(unnest(regexp_extract_all(concat(title, ' ', abstract), '\pL+'))) AS term
    FROM ${clean_patents}
)
SELECT term, count(*) FILTER (year >= 2015) AS recent_patents,
       count(*) FILTER (year BETWEEN 2000 AND 2014) AS historical_patents,
       recent_patents / greatest(historical_patents, 1) AS velocity_ratio
FROM uses
GROUP BY term
HAVING recent_patents >= 50
