WITH records AS (
    SELECT *, count(country) OVER (PARTITION BY inventor_id, country) AS in_country
    FROM ${inventor_records}
)
SELECT inventor_id, count(*) AS row_count, count(DISTINCT name) AS name_count,
       count(DISTINCT country) AS country_count, first(country ORDER BY line_no) AS kept_country,
       first(country ORDER BY in_country DESC, country) AS usual_country
FROM records
GROUP BY inventor_id
HAVING name_count > 1 OR country_count > 1
