WITH listed AS (
    SELECT row_number() OVER (ORDER BY patent_count DESC, country) AS position, *
    FROM ${top_countries}
),
slices (position, label, patent_count) AS (
    SELECT * FROM listed WHERE position <= 10
    UNION ALL
    SELECT 11, 'Others', sum(patent_count)
    FROM listed WHERE position > 10 HAVING sum(patent_count) > 0
)
SELECT position::INT AS position, label, patent_count::BIGINT AS patent_count,
       round_even(patent_count / nullif(sum(patent_count) OVER (), 0) * 100 * 10, 0) / 10 AS percent
FROM slices
