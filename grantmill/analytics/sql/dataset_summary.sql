SELECT (SELECT count(*) FROM ${first_grants}) AS total_patents,
       (SELECT count(DISTINCT nullif(inventor_id, '')) FROM inventor_feed) AS total_inventors,
       (SELECT count(DISTINCT nullif(assignee_id, '')) FROM assignee_feed) AS total_companies,
       min(year) AS first_year, max(year) AS last_year
FROM ${yearly_trends}
