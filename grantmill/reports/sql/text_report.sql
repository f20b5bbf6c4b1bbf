WITH boards AS (SELECT * FROM ${leaderboards} WHERE position <= 10),
totals AS (
    SELECT unnest([1, 2, 3, 4]) AS position,
           unnest([format('  Total Patents          : {:,}', total_patents),
                   format('  Total Inventors        : {:,}', total_inventors),
                   format('  Total Companies        : {:,}', total_companies),
                   format('  Year Range             : {} - {}', first_year, last_year)]) AS line
    FROM ${dataset_summary}
)
SELECT 'totals' AS section, position, line FROM totals WHERE line IS NOT NULL
UNION ALL
SELECT 'inventors', position,
       format('  {:>2}. {} {:>6} patents [{}]', position, rpad(name, 35, ' '), patent_count,
           country)
FROM boards WHERE result = 'top_inventors'
UNION ALL
SELECT 'companies', position,
       format('  {:>2}. {} {:>6} patents', position, rpad(name, 40, ' '), patent_count)
FROM boards WHERE result = 'top_companies'
UNION ALL
SELECT 'countries', position,
       format('  {:>2}. {}{} {:>10} patents', position, country, repeat(' ', 10 - length(country)),
              format('{:,}', patent_count))
FROM boards WHERE result = 'top_countries'
UNION ALL
SELECT 'years', position, format('  {}:  {:>10} patents', year, format('{:,}', patent_count))
FROM ${recent_periods} WHERE series = 'yearly'
UNION ALL
SELECT 'velocity', position,
       format('  {:>2}. {} {:.1f}x', position, rpad(name, 40, ' '), velocity_ratio)
FROM boards WHERE result = 'innovation_velocity' AND position <= 5
UNION ALL
SELECT 'race', position,
       format('  {} {}: {:>10} patents', year, country, format('{:,}', patent_count))
FROM ${recent_periods} WHERE series = 'race'
