SELECT patent_id, cpc_section, cpc_class, cpc_subclass, cpc_group, cpc_type, technology_area
FROM ${clean_cpc}
WHERE cpc_sequence = 0
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
