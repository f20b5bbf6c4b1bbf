SELECT cpc_subclass, count(*) FILTER (year >= 2015) AS recent_patents,
       count(*) FILTER (year < 2015) AS historical_patents,
       recent_patents / greatest(historical_patents, 1) AS velocity_ratio
FROM ${patent_subclasses} JOIN ${clean_patents} USING (patent_id)
WHERE year >= 2000
GROUP BY cpc_subclass
