SELECT country,
       count(*) FILTER (cpc_section = 'A') AS human_necessities,
       count(*) FILTER (cpc_section = 'B') AS operations_transporting,
       count(*) FILTER (cpc_section = 'C') AS chemistry_metallurgy,
       count(*) FILTER (cpc_section = 'D') AS textiles_paper,
       count(*) FILTER (cpc_section = 'E') AS fixed_constructions,
       count(*) FILTER (cpc_section = 'F') AS mechanical_engineering,
       count(*) FILTER (cpc_section = 'G') AS physics,
       count(*) FILTER (cpc_section = 'H') AS electricity,
       count(*) FILTER (cpc_section = 'Y') AS emerging_technologies,
       count(*) FILTER (technology_area = 'Other') AS other
FROM ${inventor_links}
JOIN ${clean_inventors} USING (inventor_id)
JOIN ${primary_cpc} USING (patent_id)
WHERE inventor_sequence = 0 AND country IN ('US', 'CN', 'JP', 'KR', 'DE', 'GB', 'FR', 'TW')
GROUP BY country
