WITH pf AS (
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
),
lv AS (
  SELECT list_sort(list(DISTINCT tier) FILTER (WHERE tier IS NOT NULL)) AS tier_levels,
         bool_or(tier IS NULL) AS tier_null,
         list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS country_levels,
         bool_or(country IS NULL) AS country_null,
         list_sort(list(DISTINCT experiment_group) FILTER (WHERE experiment_group IS NOT NULL)) AS experiment_group_levels,
         bool_or(experiment_group IS NULL) AS experiment_group_null
  FROM pf
)
SELECT pf.creator_id, pf.label_enrolled,
  [CASE WHEN pf.tier = x THEN 1.0 ELSE 0.0 END FOR x IN lv.tier_levels]
    || CASE WHEN lv.tier_null THEN [CASE WHEN pf.tier IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END
    || [CASE WHEN pf.country = x THEN 1.0 ELSE 0.0 END FOR x IN lv.country_levels]
    || CASE WHEN lv.country_null THEN [CASE WHEN pf.country IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END
    || [CASE WHEN pf.experiment_group = x THEN 1.0 ELSE 0.0 END FOR x IN lv.experiment_group_levels]
    || CASE WHEN lv.experiment_group_null THEN [CASE WHEN pf.experiment_group IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END
    || [pf.episodes_180d::DOUBLE, pf.listens_180d::DOUBLE, pf.revenue_180d] AS features
FROM pf CROSS JOIN lv
