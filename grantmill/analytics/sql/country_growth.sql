WITH dated AS (
    SELECT country, year, patent_id
    FROM ${patent_countries} JOIN ${clean_patents} USING (patent_id)
    WHERE year BETWEEN 1976 AND 2025
),
series AS (
    SELECT country, year, count(patent_id) AS patent_count
    FROM (SELECT DISTINCT country, unnest(range(1976, 2026))::INT AS year FROM dated)
    LEFT JOIN dated USING (country, year)
    GROUP BY ALL
)
SELECT *,
       (patent_count - lag(patent_count) OVER years) / nullif(lag(patent_count) OVER years, 0)
           AS growth,
       avg(patent_count) OVER (years ROWS 4 PRECEDING) AS mean_5y,
       (sum(patent_count) OVER years)::BIGINT AS running_total
FROM series
WINDOW years AS (PARTITION BY country ORDER BY year)
