SELECT * FROM ${inventor_counts} ORDER BY patent_count DESC, inventor_id LIMIT 20
