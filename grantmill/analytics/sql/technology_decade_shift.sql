WITH trends AS (SELECT year // 10 * 10 AS decade, * FROM ${technology_trends}),
grid AS (
    SELECT DISTINCT technology_area, unnest((SELECT list(DISTINCT decade) FROM trends)) AS decade
    FROM trends
),
counts AS (
    SELECT decade, technology_area, coalesce(sum(patent_count), 0)::BIGINT AS patent_count
    FROM grid LEFT JOIN trends USING (decade, technology_area)
    GROUP BY ALL
),
shares AS (
    SELECT *, patent_count / sum(patent_count) OVER (PARTITION BY decade) AS share FROM counts
)
SELECT later.*, later.share - earlier.share AS share_change
FROM shares AS later
LEFT JOIN shares AS earlier
    ON earlier.technology_area = later.technology_area AND earlier.decade = later.decade - 10
