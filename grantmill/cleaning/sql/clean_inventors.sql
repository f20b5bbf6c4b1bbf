SELECT inventor_id, name, country, city, state, gender_code
FROM ${inventor_records}
QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) = 1
