SELECT country, patent_count AS patents,
       coalesce(round_even(patent_count / nullif(sum(patent_count) OVER (), 0) * 1e4, 0) / 1e4, 0)
           AS share
FROM ${top_countries}
ORDER BY patent_count DESC, country
LIMIT 10
