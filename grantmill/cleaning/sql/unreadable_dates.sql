WITH dates (feed, text) AS (
    SELECT 'patent_feed', patent_date FROM patent_feed
    UNION ALL
    SELECT 'application_feed', filing_date FROM application_feed
)
SELECT feed, regexp_replace(regexp_replace(text, '\d', '9', 'g'), '\pL+', 'a', 'g') AS shape,
       count(*) AS row_count, min(text) AS example
FROM dates
WHERE text <> '' AND NOT (regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
                          AND try_cast(text AS DATE) IS NOT NULL)
GROUP BY ALL
