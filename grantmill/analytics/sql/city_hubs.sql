WITH cities AS (
    SELECT country, state, city, count(DISTINCT inventor_id) AS inventor_count,
           count(DISTINCT patent_id) AS patent_count
    FROM ${clean_inventors} JOIN ${inventor_links} USING (inventor_id)
    WHERE country IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT country,
       (row_number() OVER (
           PARTITION BY country
           ORDER BY patent_count DESC, city, state NULLS FIRST))::INT AS position,
       state, city, inventor_count, patent_count
FROM cities
QUALIFY position <= 10
