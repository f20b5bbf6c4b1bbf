SELECT *, rank() OVER worldwide AS overall_rank, rank() OVER at_home AS rank_in_country,
       100 * patent_count / nullif(sum(patent_count) OVER (), 0) AS pct_of_all
FROM ${inventor_counts}
WHERE name IS NOT NULL AND country IS NOT NULL
WINDOW worldwide AS (ORDER BY patent_count DESC),
       at_home AS (PARTITION BY country ORDER BY patent_count DESC)
