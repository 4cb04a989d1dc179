SELECT l.event_date AS ds,
       count(DISTINCT l.creator_id)::BIGINT AS active_creators,
       sum(l.listens)::BIGINT AS listens,
       sum(r.revenue_usd::DECIMAL(38,6))::DOUBLE::DOUBLE AS revenue_usd,
       round((sum(r.revenue_usd::DECIMAL(38,6))::DOUBLE / count(DISTINCT l.creator_id))::DECIMAL(38,10), 2)::DOUBLE AS rev_per_active_creator
FROM listening_events l
LEFT JOIN revenue_events r ON l.episode_id = r.episode_id
GROUP BY l.event_date
ORDER BY ds
