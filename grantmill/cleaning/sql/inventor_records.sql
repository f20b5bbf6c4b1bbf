-- Every inventor record with the name and place that it states.
SELECT line_no, inventor_id,
       nullif(regexp_replace(
           concat(disambig_inventor_name_first, ' ', disambig_inventor_name_last),
           '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS name,
       country, city, state, nullif(gender_code, '') AS gender_code
FROM inventor_feed LEFT JOIN ${places} USING (location_id)
WHERE inventor_id <> ''
