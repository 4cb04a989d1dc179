WITH published AS (
  SELECT episode_id, min(published_at::DATE) AS published_date, min(creator_id) AS creator_id
  FROM episodes WHERE episode_id IS NOT NULL GROUP BY episode_id
)
SELECT l.episode_id, p.creator_id, p.published_date,
       min(l.event_date) AS first_listen_date,
       count(*)::BIGINT AS n_rows,
       sum(l.listens)::BIGINT AS listens
FROM listening_events l JOIN published p ON p.episode_id = l.episode_id
WHERE l.event_date < p.published_date
GROUP BY l.episode_id, p.creator_id, p.published_date
