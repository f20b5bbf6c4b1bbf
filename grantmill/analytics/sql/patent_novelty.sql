WITH members AS (
    SELECT DISTINCT patent_id, grant_date, cpc_group
    FROM ${clean_cpc} JOIN ${first_grants} USING (patent_id)
    WHERE grant_date IS NOT NULL AND cpc_group IS NOT NULL
),
pairs AS (
    SELECT patent_id,
           grant_date = min(grant_date) OVER same_pair AS is_new,
           grant_date < max(grant_date) OVER same_pair AS used_later
    FROM members AS a JOIN members AS b USING (patent_id, grant_date)
    WHERE a.cpc_group < b.cpc_group
    WINDOW same_pair AS (PARTITION BY a.cpc_group, b.cpc_group)
),
sizes AS (
    SELECT patent_id, year(grant_date)::INT AS year, count(*) AS group_count
    FROM members GROUP BY ALL
)
SELECT patent_id, year, group_count,
       count(*) FILTER (is_new) AS new_pairs,
       count(*) FILTER (is_new AND used_later) AS reused_pairs,
       avg(is_new::INT) AS novelty
FROM sizes LEFT JOIN pairs USING (patent_id)
GROUP BY ALL
