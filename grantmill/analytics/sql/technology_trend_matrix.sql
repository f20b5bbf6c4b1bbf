WITH totals AS (
    SELECT technology_area, sum(patent_count) AS total FROM ${technology_trends} GROUP BY ALL
),
yearly AS (
    SELECT year,
           (SELECT list(technology_area ORDER BY total DESC, technology_area) FROM totals) AS areas,
           map(list(technology_area), list(patent_count)) AS by_area
    FROM ${technology_trends}
    WHERE year >= 2000
    GROUP BY year
)
SELECT year, areas[1] AS area_1, counts[1] AS patents_1, areas[2] AS area_2, counts[2] AS patents_2,
       areas[3] AS area_3, counts[3] AS patents_3, areas[4] AS area_4, counts[4] AS patents_4,
       areas[5] AS area_5, counts[5] AS patents_5, areas[6] AS area_6, counts[6] AS patents_6
FROM (SELECT *, [coalesce(by_area[area], 0) FOR area IN areas] AS counts FROM yearly)
