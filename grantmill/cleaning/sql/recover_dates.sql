WITH grants AS (
    SELECT patent_id, patent_date AS written FROM patent_feed
    WHERE patent_id <> '' AND withdrawn IS DISTINCT FROM 1
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
),
filings AS (
    SELECT patent_id, filing_date AS written FROM application_feed
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
),
formats (format, shape, reordered) AS (
    VALUES ('yyyy-MM-dd', '(\d{4})-(\d\d)-(\d\d)', '\1-\2-\3'),
           ('MM/dd/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'),
           ('yyyyMMdd', '(\d{4})(\d\d)(\d\d)', '\1-\2-\3')
),
readings AS (
    SELECT written, format, try_cast(regexp_replace(written, shape, reordered) AS DATE) AS day
    FROM (SELECT written FROM grants UNION SELECT written FROM filings), formats
    WHERE regexp_full_match(written, shape) AND day >= DATE '0001-01-01'
)
SELECT patent_id, granted.day AS grant_date, granted.format AS grant_format,
       filed.day AS filing_date, filed.format AS filing_format, year(granted.day)::INT AS year
FROM grants
LEFT JOIN filings USING (patent_id)
LEFT JOIN readings AS granted ON granted.written = grants.written
LEFT JOIN readings AS filed ON filed.written = filings.written
