-- Ranks of the 50 busiest inventors that have a country, named or not.
-- Whoever outranks one of the 50 is among them, so the windows need to see only those rows.
WITH link_counts AS (
    SELECT inventor_id, count(patent_id) AS patent_count
    FROM patent_inventors
    GROUP BY inventor_id
),
residents AS (
    SELECT inventor_id, name, country, patent_count
    FROM link_counts JOIN inventors USING (inventor_id)
    WHERE country IS NOT NULL
),
busiest AS (
    SELECT *, (SELECT nullif(sum(patent_count), 0) FROM residents) AS all_links
    FROM (SELECT * FROM residents ORDER BY patent_count DESC, inventor_id LIMIT 50)
)
SELECT inventor_id, name, country, patent_count,
       bigint(rank() OVER worldwide) AS overall_rank,
       bigint(rank() OVER at_home) AS rank_in_country,
       -- Whole-number division rounds the exact percentage to four places, halves up.
       double((2000000 * patent_count + all_links) DIV (2 * all_links)) / 10000 AS pct_of_total
FROM busiest
WINDOW worldwide AS (ORDER BY patent_count DESC),
       at_home AS (PARTITION BY country ORDER BY patent_count DESC)
ORDER BY patent_count DESC, inventor_id
