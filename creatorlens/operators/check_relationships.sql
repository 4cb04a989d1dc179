SELECT 'stg_podcasts' AS model, 'creator_id' AS column_name, x.creator_id AS key_value, count(*)::BIGINT AS n_rows
FROM podcasts x
WHERE x.creator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM creators y WHERE y.creator_id = x.creator_id)
GROUP BY x.creator_id
UNION ALL
SELECT 'stg_episodes' AS model, 'podcast_id' AS column_name, x.podcast_id AS key_value, count(*)::BIGINT AS n_rows
FROM episodes x
WHERE x.podcast_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM podcasts y WHERE y.podcast_id = x.podcast_id)
GROUP BY x.podcast_id
UNION ALL
SELECT 'stg_creator_events' AS model, 'creator_id' AS column_name, x.creator_id AS key_value, count(*)::BIGINT AS n_rows
FROM creator_events x
WHERE x.creator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM creators y WHERE y.creator_id = x.creator_id)
GROUP BY x.creator_id
UNION ALL
SELECT 'stg_listening_events' AS model, 'episode_id' AS column_name, x.episode_id AS key_value, count(*)::BIGINT AS n_rows
FROM listening_events x
WHERE x.episode_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM episodes y WHERE y.episode_id = x.episode_id)
GROUP BY x.episode_id
UNION ALL
SELECT 'stg_revenue_events' AS model, 'episode_id' AS column_name, x.episode_id AS key_value, count(*)::BIGINT AS n_rows
FROM revenue_events x
WHERE x.episode_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM episodes y WHERE y.episode_id = x.episode_id)
GROUP BY x.episode_id
