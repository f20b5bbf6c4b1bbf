SELECT line_no, patent_id, cpc_sequence, cpc_section, nullif(cpc_class, '') AS cpc_class,
       nullif(cpc_subclass, '') AS cpc_subclass, nullif(cpc_group, '') AS cpc_group,
       nullif(cpc_type, '') AS cpc_type,
       CASE cpc_section
           WHEN 'A' THEN 'Human Necessities'
           WHEN 'B' THEN 'Performing Operations / Transporting'
           WHEN 'C' THEN 'Chemistry / Metallurgy'
           WHEN 'D' THEN 'Textiles / Paper'
           WHEN 'E' THEN 'Fixed Constructions'
           WHEN 'F' THEN 'Mechanical Engineering'
           WHEN 'G' THEN 'Physics'
           WHEN 'H' THEN 'Electricity'
           WHEN 'Y' THEN 'Emerging Technologies'
           ELSE 'Other'
       END AS technology_area
FROM cpc_feed
WHERE patent_id <> '' AND cpc_section <> ''
