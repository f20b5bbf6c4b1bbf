WITH boards AS (SELECT * FROM ${leaderboards} WHERE position <= 15)
SELECT result AS panel, position,
       CASE WHEN result = 'top_countries' THEN country
            WHEN result IN ('top_companies', 'innovation_velocity') THEN name[:40]
            ELSE name END AS label,
       coalesce(velocity_ratio, overall_rank, patent_count) AS value
FROM boards
UNION ALL
SELECT 'yearly_trends', (row_number() OVER (ORDER BY year))::INT, year::VARCHAR, patent_count
FROM ${yearly_trends} WHERE year >= 2000
UNION ALL
SELECT 'country_pie', position, country, patent_count
FROM boards WHERE result = 'top_countries' AND position <= 10
UNION ALL
SELECT 'country_pie', 11, 'Others', sum(patent_count)
FROM boards WHERE result = 'top_countries' AND position > 10
HAVING sum(patent_count) > 0
