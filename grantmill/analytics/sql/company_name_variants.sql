SELECT regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS name_key,
       count(DISTINCT company_id) AS company_count, count(DISTINCT name) AS spelling_count,
       min(company_id) AS lowest_company_id, count(DISTINCT patent_id) AS patent_count
FROM ${clean_companies} JOIN ${company_links} USING (company_id)
WHERE name_key <> ''
GROUP BY name_key
HAVING company_count > 1
