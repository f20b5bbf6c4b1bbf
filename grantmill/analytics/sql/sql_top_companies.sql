SELECT * FROM ${company_counts}
WHERE name IS NOT NULL ORDER BY patent_count DESC, company_id LIMIT 20
