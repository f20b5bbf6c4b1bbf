WITH dated AS (
    SELECT cpc_subclass, year, patent_id
    FROM ${patent_subclasses} JOIN ${clean_patents} USING (patent_id)
    WHERE year BETWEEN 2015 AND 2025
),
series AS (
    SELECT cpc_subclass, year, ln(count(patent_id) + 1) AS level
    FROM (SELECT DISTINCT cpc_subclass, unnest(range(2015, 2026)) AS year FROM dated)
    LEFT JOIN dated USING (cpc_subclass, year)
    GROUP BY ALL
),
lines AS (
    SELECT cpc_subclass, regr_slope(level, year) AS slope, regr_intercept(level, year) AS intercept
    FROM series
    GROUP BY cpc_subclass
)
SELECT cpc_subclass, year,
       round(greatest(exp(intercept + slope * year) - 1, 0), 4) AS forecast_patents
FROM (SELECT *, unnest([2026, 2027, 2028]) AS year FROM lines)
