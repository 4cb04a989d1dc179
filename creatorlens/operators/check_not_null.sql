SELECT episode_id, podcast_id, creator_id, published_at::DATE AS published_date, duration_min
FROM episodes
WHERE episode_id IS NULL
