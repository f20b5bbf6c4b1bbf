SELECT 'yearly' AS series, (row_number() OVER (ORDER BY year DESC))::INT AS position, year,
       NULL::VARCHAR AS country, patent_count
FROM ${yearly_trends}
QUALIFY position <= 10
UNION ALL
SELECT 'race', (row_number() OVER (ORDER BY year DESC, country))::INT AS position, *
FROM ${country_race}
QUALIFY position <= 4
