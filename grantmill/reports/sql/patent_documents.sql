WITH entries (kind, patent_id, value, place) AS (
    SELECT 'inventor', patent_id, inventor_id, min(inventor_sequence)
    FROM ${inventor_links} GROUP BY ALL
    UNION ALL
    SELECT 'company', patent_id, company_id, min(assignee_sequence)
    FROM ${company_links} GROUP BY ALL
    UNION ALL
    SELECT 'code', patent_id, cpc_group, min(cpc_sequence) FROM ${clean_cpc}
    WHERE cpc_group IS NOT NULL GROUP BY ALL
)
SELECT patent_id, title, year,
       coalesce(list(value ORDER BY place NULLS LAST, value) FILTER (kind = 'inventor'), [])
           AS inventor_ids,
       coalesce(list(value ORDER BY place NULLS LAST, value) FILTER (kind = 'company'), [])
           AS company_ids,
       coalesce(list(value ORDER BY place NULLS LAST, value) FILTER (kind = 'code'), [])
           AS cpc_groups
FROM ${clean_patents} LEFT JOIN entries USING (patent_id)
GROUP BY ALL
