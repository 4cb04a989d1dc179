SELECT 'creators' AS table_name, count(*)::BIGINT AS n_rows FROM creators
UNION ALL
SELECT 'podcasts' AS table_name, count(*)::BIGINT AS n_rows FROM podcasts
UNION ALL
SELECT 'episodes' AS table_name, count(*)::BIGINT AS n_rows FROM episodes
UNION ALL
SELECT 'creator_events' AS table_name, count(*)::BIGINT AS n_rows FROM creator_events
UNION ALL
SELECT 'listening_events' AS table_name, count(*)::BIGINT AS n_rows FROM listening_events
UNION ALL
SELECT 'revenue_events' AS table_name, count(*)::BIGINT AS n_rows FROM revenue_events
