SELECT panel, position::INT AS position, label, country, year, value, country_total
FROM (
    SELECT 'totals' AS panel, unnest([1, 2, 3]) AS position,
           unnest(['Total Patents', 'Unique Inventors', 'Unique Companies']) AS label,
           unnest([total_patents, total_inventors, total_companies]) AS value
    FROM ${dataset_summary}
    UNION ALL BY NAME
    SELECT 'year_range' AS panel, unnest([1, 2]) AS position,
           unnest([first_year, last_year]) AS year
    FROM ${dataset_summary} WHERE first_year IS NOT NULL
    UNION ALL BY NAME
    SELECT 'country_race' AS panel, row_number() OVER (ORDER BY year, country) AS position,
           if(country = 'US', 'USA', 'China') AS label, country, year, patent_count AS value
    FROM ${country_race}
    UNION ALL BY NAME
    SELECT 'crossover' AS panel, 1 AS position, year FROM ${crossover_year}
    UNION ALL BY NAME
    SELECT 'country_leaders' AS panel,
           row_number() OVER (ORDER BY country_total DESC, country) AS position,
           top_inventor AS label, country, inventor_patents AS value, country_total
    FROM ${country_leaders}
)
