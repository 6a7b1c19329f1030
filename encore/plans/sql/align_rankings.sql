WITH {clean_interactions}
SELECT user_id, recommended, relevant FROM aligned
