WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY cpc_subclass) AS subclass_size FROM ${patent_subclasses}
),
held AS (
    SELECT cpc_subclass, subclass_size, company_id, count(*) AS patent_count
    FROM sized JOIN ${holdings} USING (patent_id)
    GROUP BY ALL
)
SELECT cpc_subclass,
       (row_number() OVER (PARTITION BY cpc_subclass ORDER BY patent_count DESC, company_id))::INT
           AS position,
       company_id, patent_count, patent_count / subclass_size AS share
FROM held
QUALIFY position <= 10
