SELECT * FROM ${patent_leads}
ORDER BY patent_id, inventor_name NULLS FIRST, inventor_country NULLS FIRST,
    company_name NULLS FIRST
LIMIT 1000
