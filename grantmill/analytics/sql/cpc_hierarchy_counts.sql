SELECT substr(level, 5) AS level, code, count(*) AS row_count,
       count(DISTINCT patent_id) AS patent_count
FROM ${clean_cpc} UNPIVOT (code FOR level IN (cpc_section, cpc_class, cpc_subclass, cpc_group))
GROUP BY ALL
UNION ALL
SELECT 'all', 'all', count(*), count(DISTINCT patent_id) FROM ${clean_cpc}
