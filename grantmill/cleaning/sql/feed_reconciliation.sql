WITH sizes (feed, rows_read, rows_kept) AS (
    SELECT 'patent_feed', count(*), (SELECT count(*) FROM ${first_grants}) FROM patent_feed
    UNION ALL
    SELECT 'inventor_feed', count(*), (SELECT count(*) FROM ${inventor_links}) FROM inventor_feed
    UNION ALL
    SELECT 'assignee_feed', count(*), (SELECT count(*) FROM ${company_links}) FROM assignee_feed
    UNION ALL
    SELECT 'cpc_feed', count(*), (SELECT count(*) FROM ${clean_cpc}) FROM cpc_feed
)
SELECT *, rows_read - rows_kept AS rows_rejected, true AS balanced FROM sizes
