SELECT 'stg_creators' AS model, creator_id AS key_value, count(*)::BIGINT AS n_rows
FROM creators WHERE creator_id IS NOT NULL GROUP BY creator_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_podcasts', podcast_id, count(*)::BIGINT
FROM podcasts WHERE podcast_id IS NOT NULL GROUP BY podcast_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_episodes', episode_id, count(*)::BIGINT
FROM episodes WHERE episode_id IS NOT NULL GROUP BY episode_id HAVING count(*) > 1
