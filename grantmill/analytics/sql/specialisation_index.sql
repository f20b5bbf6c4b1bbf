SELECT *, patents / sum(patents) OVER (PARTITION BY country) AS country_share,
       country_share / (sum(patents) OVER (PARTITION BY technology_area) / sum(patents) OVER ())
           AS specialisation
FROM ${leads_by_area}
