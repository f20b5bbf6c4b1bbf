WITH boards AS (SELECT * FROM ${leaderboards} WHERE position <= 10),
entries AS (
    SELECT 'total_patents' AS section, 1 AS position, count(*) AS patents FROM ${first_grants}
    UNION ALL BY NAME
    SELECT result AS section, position, name, country, patent_count AS patents
    FROM boards WHERE result IN ('top_inventors', 'top_companies')
    UNION ALL BY NAME
    SELECT 'top_countries' AS section,
           row_number() OVER (ORDER BY patents DESC, country) AS position, *
    FROM ${country_share}
    UNION ALL BY NAME
    SELECT 'yearly_trends' AS section, row_number() OVER (ORDER BY year) AS position, year,
           patent_count AS patents
    FROM ${yearly_trends}
    UNION ALL BY NAME
    SELECT 'fastest_accelerating_companies' AS section, position, name, recent_patents,
           historical_patents, velocity_ratio
    FROM boards WHERE result = 'innovation_velocity'
)
SELECT section, position::INT AS position, name, country, year, patents, share, recent_patents,
       historical_patents, velocity_ratio
FROM entries
