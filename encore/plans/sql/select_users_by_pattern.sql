WITH {clean_interactions},
u AS (SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS user_index
      FROM pruned GROUP BY user_id)
SELECT user_index, user_id FROM u WHERE regexp_matches(user_index::VARCHAR, '25[0-5]')
