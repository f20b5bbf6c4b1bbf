SELECT patent_id, later.title, later.grant_date, later.patent_type, later.num_claims,
       CASE WHEN earlier.patent_id IS NULL THEN 'inserted'
            WHEN later.patent_id IS NULL THEN 'deleted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ${first_grants} AS earlier FULL JOIN ${merged_patents} AS later USING (patent_id)
