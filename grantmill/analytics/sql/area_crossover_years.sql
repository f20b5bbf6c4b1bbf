WITH yearly AS (
    SELECT technology_area, year, count(*) FILTER (country = 'US') AS us,
           count(*) FILTER (country = 'CN') AS cn
    FROM ${patent_countries}
    JOIN ${clean_patents} USING (patent_id)
    JOIN ${primary_cpc} USING (patent_id)
    WHERE year >= 1990 AND country IN ('US', 'CN')
    GROUP BY ALL
)
SELECT technology_area, sum(us)::BIGINT AS us_patents, sum(cn)::BIGINT AS cn_patents,
       min(year) FILTER (us > 0 AND cn >= us) AS crossover_year
FROM yearly
GROUP BY technology_area
