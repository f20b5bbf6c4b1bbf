SELECT * FROM ${text_report} WHERE section NOT IN ('years', 'race')
UNION ALL
SELECT 'latest', if(country = 'US', 1, 2),
       format('  {}: {:>10} patents', country, format('{:,}', patent_count))
FROM ${latest_by_country}
