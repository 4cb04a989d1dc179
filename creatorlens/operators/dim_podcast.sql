SELECT podcast_id, creator_id, category, created_at
FROM podcasts
