WITH judged AS (
    SELECT line_no, raw_text || chr(9) AS record,
           CASE WHEN raw_text = '' THEN 'blank'
                WHEN regexp_full_match(record, '(("([^"]|"")*"|[^"\t][^\t]*)?\t)+') THEN 'ok'
                ELSE 'malformed' END AS status
    FROM patent_lines
),
split AS (
    SELECT line_no, status,
           CASE WHEN status = 'ok' THEN [
               nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END,
                   '')
               FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^"\t][^\t]*|)\t', 1)
           ] END AS fields
    FROM judged
)
SELECT line_no, status, fields[1] AS patent_id, fields[2] AS patent_type,
       CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') AND fields[3] >= '0001'
            THEN try_cast(fields[3] AS DATE) END AS grant_date,
       fields[4] AS title,
       try_cast(regexp_extract(fields[6], '^(-?\d+)(\.0+)?$', 1) AS INT) AS num_claims,
       try_cast(regexp_extract(fields[7], '^(-?\d+)(\.0+)?$', 1) AS INT) AS withdrawn
FROM split
