WITH waits AS (
    SELECT coalesce(technology_area, 'Unclassified') AS technology_area, filing_date, grant_date
    FROM ${clean_patents} LEFT JOIN ${primary_cpc} USING (patent_id)
    WHERE filing_date <= grant_date
),
months AS (
    SELECT (DATE '1976-01-01' + to_months(n::INT))::DATE AS month, last_day(month) AS month_end
    FROM range(600) AS numbers (n)
)
SELECT technology_area, month,
       count(*) FILTER (filing_date BETWEEN month AND month_end) AS filed,
       count(*) FILTER (grant_date BETWEEN month AND month_end) AS granted,
       count(*) FILTER (filing_date <= month_end AND grant_date > month_end) AS pending,
       avg(month_end - filing_date) FILTER (filing_date <= month_end AND grant_date > month_end)
           AS mean_age_days
FROM waits, months
GROUP BY ALL
