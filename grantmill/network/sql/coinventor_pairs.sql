WITH sized AS (SELECT *, count(*) OVER (PARTITION BY inventor_id) AS patents FROM ${team_members})
SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS shared_patents,
       count(*) / (min(a.patents + b.patents) - count(*)) AS overlap
FROM sized AS a JOIN sized AS b USING (patent_id)
WHERE a.inventor_id < b.inventor_id
GROUP BY ALL
