-- Every company with the number of its links to a patent.
SELECT company_id, name, country, count(patent_id) AS patent_count
FROM ${clean_companies} JOIN ${company_links} USING (company_id)
GROUP BY ALL
