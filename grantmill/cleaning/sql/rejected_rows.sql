WITH judged AS (
    SELECT 'patent_feed' AS feed, line_no,
           CASE WHEN is_withdrawn THEN 'withdrawn'
                WHEN patent_id IS NULL THEN 'missing_id'
                WHEN line_no > min(line_no) OVER (PARTITION BY patent_id, is_withdrawn)
                THEN 'duplicate' END AS reason
    FROM ${grant_versions} WHERE source = 'patent_feed'
    UNION ALL
    SELECT 'inventor_feed', line_no,
           CASE WHEN nullif(inventor_id, '') IS NULL THEN 'missing_id'
                WHEN line_no > min(line_no) OVER (
                    PARTITION BY nullif(patent_id, ''), inventor_id, inventor_sequence)
                THEN 'duplicate' END
    FROM inventor_feed
    UNION ALL
    SELECT 'assignee_feed', line_no,
           CASE WHEN nullif(assignee_id, '') IS NULL THEN 'missing_id'
                WHEN line_no > min(line_no) OVER (
                    PARTITION BY nullif(patent_id, ''), assignee_id, assignee_sequence)
                THEN 'duplicate' END
    FROM assignee_feed
    UNION ALL
    SELECT 'cpc_feed', line_no,
           CASE WHEN nullif(patent_id, '') IS NULL THEN 'missing_id'
                WHEN nullif(cpc_section, '') IS NULL THEN 'missing_section' END
    FROM cpc_feed
)
SELECT * FROM judged WHERE reason IS NOT NULL
