SELECT * REPLACE (
    round_even(patent_count / nullif(sum(patent_count) OVER (), 0) * 100 * 1e4, 0) / 1e4
        AS pct_of_all)
FROM ${full_inventor_ranking}
ORDER BY patent_count DESC, inventor_id
LIMIT 50
