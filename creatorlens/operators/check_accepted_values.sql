SELECT 'stg_creators' AS model, 'tier' AS column_name, tier AS value, count(*)::BIGINT AS n_rows
FROM creators WHERE tier IS NOT NULL AND tier NOT IN ('Small', 'Mid', 'Large') GROUP BY tier
UNION ALL
SELECT 'stg_creators', 'experiment_group', experiment_group, count(*)::BIGINT
FROM creators WHERE experiment_group IS NOT NULL AND experiment_group NOT IN ('control', 'treatment')
GROUP BY experiment_group
UNION ALL
SELECT 'stg_creator_events', 'event_name', event_name, count(*)::BIGINT
FROM creator_events WHERE event_name IS NOT NULL
  AND event_name NOT IN ('signup', 'eligible', 'enroll', 'first_payout')
GROUP BY event_name
