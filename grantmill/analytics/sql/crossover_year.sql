SELECT year, us.patent_count AS us_patents, cn.patent_count AS cn_patents
FROM ${country_race} AS us JOIN ${country_race} AS cn USING (year)
WHERE us.country = 'US' AND cn.country = 'CN' AND cn.patent_count >= us.patent_count
ORDER BY year
LIMIT 1
