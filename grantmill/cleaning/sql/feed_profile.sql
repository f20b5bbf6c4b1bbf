WITH cells AS (
    SELECT 'patent_feed' AS feed, *
    FROM (UNPIVOT (SELECT concat(COLUMNS(* EXCLUDE line_no)) FROM patent_feed) ON *)
    UNION ALL SELECT 'abstract_feed', *
    FROM (UNPIVOT (SELECT concat(COLUMNS(* EXCLUDE line_no)) FROM abstract_feed) ON *)
    UNION ALL SELECT 'application_feed', *
    FROM (UNPIVOT (SELECT concat(COLUMNS(* EXCLUDE line_no)) FROM application_feed) ON *)
    UNION ALL SELECT 'inventor_feed', *
    FROM (UNPIVOT (SELECT concat(COLUMNS(* EXCLUDE line_no)) FROM inventor_feed) ON *)
    UNION ALL SELECT 'assignee_feed', *
    FROM (UNPIVOT (SELECT concat(COLUMNS(* EXCLUDE line_no)) FROM assignee_feed) ON *)
    UNION ALL SELECT 'location_feed', *
    FROM (UNPIVOT (SELECT concat(COLUMNS(* EXCLUDE line_no)) FROM location_feed) ON *)
    UNION ALL SELECT 'cpc_feed', *
    FROM (UNPIVOT (SELECT concat(COLUMNS(* EXCLUDE line_no)) FROM cpc_feed) ON *)
),
declared AS (
    SELECT table_name AS feed, column_name AS name
    FROM information_schema.columns
    WHERE ends_with(table_name, '_feed') AND column_name <> 'line_no'
)
SELECT feed, name AS column_name, count(value) AS row_count,
       count(*) FILTER (value = '') AS null_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       max(length(nullif(value, '')))::INT AS max_length
FROM cells FULL JOIN declared USING (feed, name)
GROUP BY ALL
