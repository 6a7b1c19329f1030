SELECT source, lines, records, lines - records AS skipped
FROM (
    SELECT source, count(*) AS lines,
           count(*) FILTER (WHERE (source = 'mismatches' AND starts_with(line, 'ERROR: '))
                               OR (source = 'accepted' AND starts_with(line, '< ERROR: '))) AS records
    FROM match_log GROUP BY source
)
