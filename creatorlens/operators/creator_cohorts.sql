WITH cohort AS (
  SELECT DISTINCT creator_id, date_trunc('month', created_at)::DATE AS cohort_month FROM creators
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
months AS (SELECT DISTINCT creator_id, date_trunc('month', published_at)::DATE AS m FROM episodes),
counts AS (
  SELECT c.cohort_month,
         ((year(m.m) - year(c.cohort_month)) * 12 + month(m.m) - month(c.cohort_month))::INTEGER AS months_since,
         count(DISTINCT c.creator_id) AS active_creators
  FROM months m JOIN cohort c ON c.creator_id = m.creator_id
  GROUP BY 1, 2
)
SELECT counts.cohort_month, counts.months_since, sizes.cohort_size::BIGINT AS cohort_size,
       counts.active_creators::BIGINT AS active_creators,
       round((counts.active_creators::DOUBLE / sizes.cohort_size)::DECIMAL(38,10), 4)::DOUBLE AS active_share
FROM counts JOIN sizes ON sizes.cohort_month = counts.cohort_month
