WITH held AS (
    SELECT *, count(technology_area) OVER (PARTITION BY company_id, technology_area) AS in_area
    FROM ${holdings} JOIN ${clean_patents} USING (patent_id)
    LEFT JOIN ${primary_cpc} USING (patent_id)
),
staff AS (
    SELECT company_id, count(DISTINCT inventor_id) AS inventor_count
    FROM held LEFT JOIN ${team_members} USING (patent_id)
    GROUP BY company_id
)
SELECT company_id, count(*) AS patent_count, min(year) AS first_year, max(year) AS last_year,
       avg(num_claims) AS mean_claims, inventor_count,
       first(technology_area ORDER BY in_area DESC, technology_area) AS main_area
FROM held JOIN staff USING (company_id)
GROUP BY ALL
