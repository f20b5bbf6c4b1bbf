-- Every grant record of both deliveries, typed.
SELECT source, line_no, nullif(patent_id, '') AS patent_id, nullif(patent_title, '') AS title,
       CASE WHEN regexp_full_match(patent_date, '\d{4}-\d\d-\d\d') AND patent_date >= '0001'
            THEN try_cast(patent_date AS DATE) END AS grant_date,
       nullif(patent_type, '') AS patent_type, num_claims,
       coalesce(withdrawn = 1, false) AS is_withdrawn
FROM (SELECT 'patent_feed' AS source, * FROM patent_feed
      UNION ALL
      SELECT 'patent_updates', * FROM patent_updates)
