WITH held AS (
    SELECT year, company_id, name, count(*) AS patent_count
    FROM ${holdings} JOIN ${clean_patents} USING (patent_id)
    JOIN ${clean_companies} USING (company_id)
    GROUP BY ALL
)
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY held.patent_count DESC, company_id))::INT
           AS position,
       company_id, name, held.patent_count,
       100 * held.patent_count / granted.patent_count AS pct_of_year
FROM held JOIN ${yearly_trends} AS granted USING (year)
QUALIFY position <= 10
