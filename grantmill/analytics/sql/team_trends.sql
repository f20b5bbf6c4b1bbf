WITH teams AS (
    SELECT patent_id, year, count(*) AS members, count(*) FILTER (gender_code = 'F') AS women,
           count(DISTINCT country) AS countries
    FROM ${team_members}
    JOIN ${clean_inventors} USING (inventor_id)
    JOIN ${clean_patents} USING (patent_id)
    WHERE year BETWEEN 1976 AND 2025
    GROUP BY ALL
)
SELECT year, count(*) AS patent_count, avg(members) AS mean_team_size,
       avg((members = 1)::INT) AS solo_share, avg((women > 0)::INT) AS female_share,
       avg((countries > 1)::INT) AS international_share
FROM teams
GROUP BY year
