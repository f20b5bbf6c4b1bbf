WITH dated AS (
    SELECT inventor_id, patent_id, inventor_sequence, year,
           year - dense_rank() OVER (PARTITION BY inventor_id ORDER BY year) AS streak
    FROM ${inventor_links} JOIN ${clean_patents} USING (patent_id)
    WHERE year IS NOT NULL
),
measured AS (
    SELECT *, count(DISTINCT year) OVER (PARTITION BY inventor_id, streak) AS streak_years
    FROM dated
)
SELECT inventor_id, count(DISTINCT patent_id) AS patent_count,
       count(DISTINCT patent_id) FILTER (inventor_sequence = 0) AS lead_count,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::INT AS active_years,
       max(streak_years)::INT AS longest_run
FROM measured
GROUP BY inventor_id
