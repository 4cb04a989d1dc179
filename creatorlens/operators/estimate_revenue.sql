WITH c AS (SELECT DISTINCT creator_id, enrolled FROM creators)
SELECT l.event_date, l.creator_id, l.podcast_id, l.episode_id,
       round((greatest(0, l.listens / 1000.0 * CASE WHEN c.enrolled = 1 THEN 18 ELSE 6 END))::DECIMAL(38,10), 2)::DOUBLE AS revenue_usd
FROM listening_events l LEFT JOIN c ON c.creator_id = l.creator_id
