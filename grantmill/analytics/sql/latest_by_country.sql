SELECT country, year, coalesce(patent_count, 0) AS patent_count
FROM (VALUES ('US'), ('CN')) AS rivals (country) LEFT JOIN ${country_race} USING (country)
WHERE EXISTS ${country_race}
QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) = 1
