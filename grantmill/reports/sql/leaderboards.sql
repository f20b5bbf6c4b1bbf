-- The rows of the stored leaderboards, each with its position.
SELECT 'top_inventors' AS result,
       (row_number() OVER (ORDER BY patent_count DESC, inventor_id))::INT AS position, *
FROM ${top_inventors}
UNION ALL BY NAME
SELECT 'top_companies' AS result,
       (row_number() OVER (ORDER BY patent_count DESC, company_id))::INT AS position, *
FROM ${top_companies}
UNION ALL BY NAME
SELECT 'top_countries' AS result,
       (row_number() OVER (ORDER BY patent_count DESC, country))::INT AS position, *
FROM ${top_countries}
UNION ALL BY NAME
SELECT 'inventor_ranking' AS result,
       (row_number() OVER (ORDER BY patent_count DESC, inventor_id))::INT AS position, *
FROM ${inventor_ranking}
UNION ALL BY NAME
SELECT 'innovation_velocity' AS result,
       (row_number() OVER (ORDER BY velocity_ratio DESC, name))::INT AS position, *
FROM ${innovation_velocity}
