SELECT assignee_id AS company_id,
       coalesce(
           nullif(disambig_assignee_organization, ''),
           nullif(regexp_replace(
               concat(disambig_assignee_individual_name_first, ' ',
                      disambig_assignee_individual_name_last),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')) AS name,
       assignee_type, country
FROM assignee_feed LEFT JOIN ${places} USING (location_id)
WHERE assignee_id <> ''
QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY line_no) = 1
