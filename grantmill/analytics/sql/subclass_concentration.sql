WITH held AS (
    SELECT cpc_subclass, count(*) AS patents,
           patents / sum(patents) OVER (PARTITION BY cpc_subclass) AS share
    FROM ${patent_subclasses} JOIN ${holdings} USING (patent_id)
    GROUP BY cpc_subclass, company_id
)
SELECT cpc_subclass, count(*) AS company_count, sum(patents)::BIGINT AS holdings,
       max(share) AS leader_share, sum(share * share) AS herfindahl
FROM held
GROUP BY cpc_subclass
