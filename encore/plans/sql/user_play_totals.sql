WITH {clean_interactions}
SELECT user_id, sum(plays)::BIGINT AS total_plays FROM clean GROUP BY user_id
