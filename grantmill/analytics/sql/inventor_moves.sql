WITH lead_owners AS (
    SELECT patent_id, min(company_id) AS company_id
    FROM ${company_links} WHERE assignee_sequence = 0 GROUP BY patent_id
),
steps AS (
    SELECT inventor_id, company_id AS to_company_id,
           lag(company_id) OVER (PARTITION BY inventor_id ORDER BY grant_date, patent_id)
               AS from_company_id
    FROM ${team_members} JOIN ${first_grants} USING (patent_id) JOIN lead_owners USING (patent_id)
    WHERE grant_date IS NOT NULL
)
SELECT from_company_id, to_company_id, count(*) AS moves, count(DISTINCT inventor_id) AS inventors
FROM steps
WHERE from_company_id <> to_company_id
GROUP BY ALL
