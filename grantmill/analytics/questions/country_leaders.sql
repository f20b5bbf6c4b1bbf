-- Everyone who ties for first place in their country, most productive countries first.
-- The best count and the total come from one aggregate, so no window sorts a whole country.
WITH link_counts AS (
    SELECT inventor_id, count(patent_id) AS inventor_patents
    FROM patent_inventors
    GROUP BY inventor_id
),
residents AS (
    SELECT inventor_id, name, country, inventor_patents
    FROM link_counts JOIN inventors USING (inventor_id)
    WHERE country IS NOT NULL
),
first_places AS (
    SELECT country, max(inventor_patents) AS inventor_patents,
           sum(inventor_patents) AS country_total
    FROM residents
    GROUP BY country
)
SELECT inventor_id, name AS top_inventor, country, inventor_patents, country_total
FROM residents JOIN first_places USING (country, inventor_patents)
ORDER BY country_total DESC, country, inventor_id
LIMIT 20
