WITH {clean_interactions}
SELECT 'raw_play_rows' AS stage, (SELECT count(*) FROM play_counts) AS row_count
UNION ALL SELECT 'quarantined_play_rows', (SELECT count(*) FROM play_checked WHERE reason IS NOT NULL)
UNION ALL SELECT 'valid_pairs', (SELECT count(*) FROM valid_pairs)
UNION ALL SELECT 'clean_play_rows', (SELECT count(*) FROM clean)
UNION ALL SELECT 'mismatch_records', (SELECT count(*) FROM mismatch_records)
UNION ALL SELECT 'malformed_mismatch_records', (SELECT count(*) FROM mismatch_records WHERE NOT well_formed)
UNION ALL SELECT 'accepted_records', (SELECT count(*) FROM accepted_records)
UNION ALL SELECT 'blocked_songs', (SELECT count(*) FROM blocked)
UNION ALL SELECT 'genre_rows', (SELECT count(*) FROM track_genres)
UNION ALL SELECT 'clean_genre_rows', (SELECT count(*) FROM clean_genres)
