SELECT * FROM ${inventor_counts}
WHERE name IS NOT NULL AND country IS NOT NULL
ORDER BY patent_count DESC, inventor_id
LIMIT 20
