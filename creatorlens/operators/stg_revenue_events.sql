SELECT event_date, creator_id, podcast_id, episode_id, revenue_usd
FROM revenue_events
