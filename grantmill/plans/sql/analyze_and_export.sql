WITH figures (result_name, size, total) AS (
    SELECT 'top_inventors', count(*), sum(patent_count) FROM ${top_inventors}
    UNION ALL SELECT 'top_companies', count(*), sum(patent_count) FROM ${top_companies}
    UNION ALL SELECT 'top_countries', count(*), sum(patent_count) FROM ${top_countries}
    UNION ALL SELECT 'yearly_trends', count(*), sum(patent_count) FROM ${yearly_trends}
    UNION ALL SELECT 'patent_leads_preview', count(*), count(DISTINCT patent_id)
              FROM ${patent_leads_preview}
    UNION ALL SELECT 'country_leaders', count(*), sum(inventor_patents) FROM ${country_leaders}
    UNION ALL SELECT 'inventor_ranking', count(*), sum(patent_count) FROM ${inventor_ranking}
    UNION ALL SELECT 'innovation_velocity', count(*), sum(recent_patents)
    FROM ${innovation_velocity}
    UNION ALL SELECT 'country_race', count(*), sum(patent_count) FROM ${country_race}
)
SELECT result_name, size AS table_rows, size AS csv_rows, coalesce(total, 0)::BIGINT AS count_total
FROM figures
