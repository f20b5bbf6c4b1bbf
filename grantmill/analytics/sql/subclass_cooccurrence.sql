WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY cpc_subclass) AS patents FROM ${patent_subclasses}
)
SELECT a.cpc_subclass AS subclass_a, b.cpc_subclass AS subclass_b, count(*) AS joint_patents,
       count(*) * (SELECT count(DISTINCT patent_id) FROM sized) / min(a.patents * b.patents) AS lift
FROM sized AS a JOIN sized AS b USING (patent_id)
WHERE a.cpc_subclass < b.cpc_subclass
GROUP BY subclass_a, subclass_b
