WITH eps AS (SELECT creator_id, count(*) AS n FROM episodes GROUP BY creator_id),
lis AS (SELECT creator_id, sum(listens) AS s FROM listening_events GROUP BY creator_id),
rev AS (SELECT creator_id, sum(revenue_usd::DECIMAL(38,6))::DOUBLE AS s FROM revenue_events GROUP BY creator_id)
SELECT c.creator_id, c.tier, c.country, c.experiment_group,
       coalesce(eps.n, 0)::BIGINT AS episodes_180d,
       coalesce(lis.s, 0)::BIGINT AS listens_180d,
       coalesce(rev.s, 0)::DOUBLE AS revenue_180d,
       c.eligible, c.enrolled AS label_enrolled
FROM creators c
LEFT JOIN eps ON eps.creator_id = c.creator_id
LEFT JOIN lis ON lis.creator_id = c.creator_id
LEFT JOIN rev ON rev.creator_id = c.creator_id
WHERE c.eligible = 1
