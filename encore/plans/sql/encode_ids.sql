WITH {clean_interactions},
u AS (SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS user_index
      FROM pruned GROUP BY user_id),
s AS (SELECT song_id, (row_number() OVER (ORDER BY count(*) DESC, song_id) - 1)::INTEGER AS song_index
      FROM pruned GROUP BY song_id)
SELECT p.user_id, p.song_id, p.plays, u.user_index, s.song_index
FROM pruned p JOIN u ON u.user_id = p.user_id JOIN s ON s.song_id = p.song_id
