WITH abstracts AS (
    SELECT patent_id, nullif(patent_abstract, '') AS abstract
    FROM abstract_feed
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
),
filings AS (
    SELECT patent_id,
           CASE WHEN regexp_full_match(filing_date, '\d{4}-\d\d-\d\d') AND filing_date >= '0001'
                THEN try_cast(filing_date AS DATE) END AS filing_date
    FROM application_feed
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
)
SELECT patent_id, title, abstract, filing_date, grant_date, year(grant_date)::INT AS year,
       patent_type, num_claims
FROM ${first_grants}
LEFT JOIN abstracts USING (patent_id)
LEFT JOIN filings USING (patent_id)
