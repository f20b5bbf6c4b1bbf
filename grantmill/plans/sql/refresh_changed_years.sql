WITH earlier AS (SELECT *, year(grant_date)::INT AS year FROM ${first_grants}),
later AS (SELECT *, year(grant_date)::INT AS year FROM ${merged_patents})
SELECT year, count(earlier.patent_id) AS patents_before, count(later.patent_id) AS patents_after,
       count(*) FILTER (earlier IS DISTINCT FROM later) AS changed_patents,
       changed_patents > 0 AS rewritten
FROM earlier FULL JOIN later USING (patent_id, year)
WHERE year IS NOT NULL
GROUP BY year
