SELECT experiment_group, count(*)::BIGINT AS n_creators, sum(eligible)::BIGINT AS n_eligible,
       count(*) FILTER (WHERE eligible = 1 AND enrolled = 1)::BIGINT AS n_enrolled_given_eligible
FROM creators
GROUP BY experiment_group
