SELECT event_ts, creator_id, event_name
FROM creator_events
