WITH c AS (SELECT DISTINCT creator_id, tier, created_at FROM creators)
SELECT e.episode_id, e.creator_id, e.published_at::DATE AS published_date, c.tier,
       c.created_at AS creator_created_at,
       datediff('day', c.created_at::DATE, e.published_at::DATE)::INTEGER AS age_days
FROM episodes e LEFT JOIN c ON c.creator_id = e.creator_id
