SELECT event_date, episode_id, podcast_id, creator_id, listens
FROM listening_events
