WITH links (table_name, patent_id, entity_id, position) AS (
    SELECT 'patent_inventors', * FROM ${inventor_links}
    UNION ALL
    SELECT 'patent_companies', * FROM ${company_links}
),
expected AS (
    SELECT unnest(['patent_inventors', 'patent_companies']) AS table_name, patent_id
    FROM ${first_grants}
),
lead_counts AS (
    SELECT table_name, patent_id, count(*) FILTER (position = 0) AS leads
    FROM expected LEFT JOIN links USING (table_name, patent_id)
    GROUP BY ALL
),
breaches (table_name, rule) AS (
    SELECT table_name, 'null_patent' FROM links WHERE patent_id IS NULL
    UNION ALL
    SELECT table_name, 'unknown_patent' FROM links ANTI JOIN patent_feed USING (patent_id)
    WHERE patent_id IS NOT NULL
    UNION ALL
    SELECT table_name, 'withdrawn_patent'
    FROM links SEMI JOIN patent_feed USING (patent_id) ANTI JOIN ${first_grants} USING (patent_id)
    UNION ALL
    SELECT table_name, 'repeated_pair' FROM links WHERE patent_id IS NOT NULL
    GROUP BY table_name, patent_id, entity_id HAVING count(*) > 1
    UNION ALL
    SELECT table_name, 'no_lead' FROM lead_counts WHERE leads = 0
    UNION ALL
    SELECT table_name, 'several_leads' FROM lead_counts WHERE leads > 1
),
checks AS (
    SELECT table_name, unnest(['null_patent', 'unknown_patent', 'withdrawn_patent',
                               'repeated_pair', 'no_lead', 'several_leads']) AS rule
    FROM (VALUES ('patent_inventors'), ('patent_companies')) AS link_tables (table_name)
)
SELECT table_name, rule, count(breaches.rule) AS violations
FROM checks LEFT JOIN breaches USING (table_name, rule)
GROUP BY ALL
