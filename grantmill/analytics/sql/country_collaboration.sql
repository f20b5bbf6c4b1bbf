WITH sized AS (SELECT *, count(*) OVER (PARTITION BY country) AS patents FROM ${patent_countries})
SELECT a.country AS country_a, b.country AS country_b, count(*) AS joint_patents,
       count(*) / min(a.patents) AS share_of_a, count(*) / min(b.patents) AS share_of_b
FROM sized AS a JOIN sized AS b USING (patent_id)
WHERE a.country < b.country
GROUP BY ALL
