WITH c AS (SELECT DISTINCT creator_id, created_at, eligible, enrolled, first_payout FROM creators)
SELECT created_at AS event_ts, creator_id, 'signup' AS event_name FROM c
UNION ALL SELECT NULL::TIMESTAMP, creator_id, 'eligible' FROM c WHERE eligible = 1
UNION ALL SELECT NULL::TIMESTAMP, creator_id, 'enroll' FROM c WHERE enrolled = 1
UNION ALL SELECT NULL::TIMESTAMP, creator_id, 'first_payout' FROM c WHERE first_payout = 1
