-- Fetch-run audit: accepted page per offset is the latest status-200 fetch.
WITH accepted AS (
  SELECT run_id, start, arg_max(body, fetched_at) AS body
  FROM feed_pages WHERE status = 200 GROUP BY run_id, start
),
pages AS (
  SELECT run_id, start,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'ARRAY' END, false) AS valid,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body::JSON) = 'ARRAY' THEN json_array_length(body::JSON) END END AS n
  FROM accepted
),
runs AS (
  SELECT run_id, any_value(feed) AS feed, any_value(season) AS season,
         CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS failed_requests,
         max(fetched_at) AS last_fetched_at,
         max(start) AS max_requested
  FROM feed_pages GROUP BY run_id
),
per_run AS (
  SELECT r.*,
         (SELECT count(*) FROM pages p WHERE p.run_id = r.run_id) AS accepted_pages,
         (SELECT coalesce(sum(n), 0) FROM pages p WHERE p.run_id = r.run_id) AS objects,
         EXISTS (SELECT 1 FROM pages p WHERE p.run_id = r.run_id AND NOT p.valid) AS malformed,
         EXISTS (SELECT 1 FROM feed_pages f WHERE f.run_id = r.run_id
                 AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.run_id = f.run_id AND a.start = f.start)) AS failed,
         (SELECT min(start) FROM pages p WHERE p.run_id = r.run_id AND p.valid AND p.n = 0) AS end_start
  FROM runs r
),
judged AS (
  SELECT *,
         CASE WHEN feed IN ('games', 'players') THEN EXISTS (SELECT 1 FROM pages p WHERE p.run_id = per_run.run_id AND p.start = 0)
              ELSE end_start IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM pages p WHERE p.run_id = per_run.run_id AND p.start > end_start)
                   AND NOT EXISTS (SELECT 1 FROM pages p WHERE p.run_id = per_run.run_id AND p.start < end_start
                                   AND (p.start % 1000 <> 0 OR NOT p.valid OR p.n = 0))
                   AND (SELECT count(*) FROM pages p WHERE p.run_id = per_run.run_id AND p.start < end_start) = end_start / 1000
         END AS complete
  FROM per_run
)
SELECT run_id, feed, season, requests, failed_requests, CAST(accepted_pages AS BIGINT) AS accepted_pages,
       CAST(objects AS BIGINT) AS objects,
       CASE WHEN malformed THEN 'malformed' WHEN failed THEN 'failed' WHEN complete THEN 'complete' ELSE 'stopped' END AS state,
       last_fetched_at
FROM judged
