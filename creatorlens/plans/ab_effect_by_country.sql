WITH arms AS (
  SELECT country, 
         count(*) FILTER (WHERE experiment_group = 'control') AS rows_c,
         count(*) FILTER (WHERE experiment_group = 'control' AND eligible = 1) AS nc,
         count(*) FILTER (WHERE experiment_group = 'control' AND eligible = 1 AND enrolled = 1) AS sc,
         count(*) FILTER (WHERE experiment_group = 'treatment') AS rows_t,
         count(*) FILTER (WHERE experiment_group = 'treatment' AND eligible = 1) AS nt,
         count(*) FILTER (WHERE experiment_group = 'treatment' AND eligible = 1 AND enrolled = 1) AS st
  FROM creators
  WHERE experiment_group IN ('control', 'treatment')
  GROUP BY country
),
rates AS (
  SELECT *,
         CASE WHEN rows_c > 0 THEN sc::DOUBLE / greatest(nc, 1) END AS pc,
         CASE WHEN rows_t > 0 THEN st::DOUBLE / greatest(nt, 1) END AS pt
  FROM arms
),
ci AS (
  SELECT *, pt - pc AS diff,
         CASE WHEN nc > 0 AND nt > 0 THEN 1.959963985 * sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) END AS half
  FROM rates
)
SELECT country,
       round((pc)::DECIMAL(38,10), 6)::DOUBLE AS control_rate, round((pt)::DECIMAL(38,10), 6)::DOUBLE AS treatment_rate,
       round((diff)::DECIMAL(38,10), 6)::DOUBLE AS diff_treat_minus_control,
       round((diff - half)::DECIMAL(38,10), 6)::DOUBLE AS ci95_low, round((diff + half)::DECIMAL(38,10), 6)::DOUBLE AS ci95_high,
       round((diff / NULLIF(pc, 0))::DECIMAL(38,10), 6)::DOUBLE AS relative_lift
FROM ci
