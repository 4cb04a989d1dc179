WITH l AS (
  SELECT event_date AS ds, count(DISTINCT creator_id) AS a, sum(listens) AS li
  FROM listening_events GROUP BY event_date
),
r AS (
  SELECT r.event_date AS ds, sum(r.revenue_usd::DECIMAL(38,6))::DOUBLE AS rev
  FROM revenue_events r
  WHERE r.episode_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM listening_events x
                WHERE x.episode_id = r.episode_id AND x.event_date = r.event_date)
  GROUP BY r.event_date
)
SELECT l.ds, l.a::BIGINT AS active_creators, l.li::BIGINT AS listens, r.rev::DOUBLE AS revenue_usd,
       round((r.rev / l.a)::DECIMAL(38,10), 2)::DOUBLE AS rev_per_active_creator
FROM l LEFT JOIN r ON r.ds = l.ds
ORDER BY l.ds
