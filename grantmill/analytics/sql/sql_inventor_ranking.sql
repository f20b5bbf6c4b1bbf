SELECT *, rank() OVER worldwide AS overall_rank, rank() OVER at_home AS rank_in_country,
       floor(1000000 * patent_count / nullif(sum(patent_count) OVER (), 0) + 0.5) / 1e4
           AS pct_of_total
FROM ${inventor_counts}
WHERE country IS NOT NULL
WINDOW worldwide AS (ORDER BY patent_count DESC),
       at_home AS (PARTITION BY country ORDER BY patent_count DESC)
ORDER BY patent_count DESC, inventor_id
LIMIT 50
