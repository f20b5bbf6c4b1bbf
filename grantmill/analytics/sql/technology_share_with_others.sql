WITH listed AS (
    SELECT row_number() OVER (ORDER BY patent_count DESC, technology_area) AS position, *
    FROM ${technology_share}
),
slices (position, label, patent_count) AS (
    SELECT * FROM listed WHERE position <= 8
    UNION ALL
    SELECT 9, 'Others', sum(patent_count) FROM listed WHERE position > 8 HAVING count(*) > 0
)
SELECT position::INT AS position, label, patent_count::BIGINT AS patent_count,
       round_even(patent_count / sum(patent_count) OVER () * 100 * 10, 0) / 10 AS percent
FROM slices
