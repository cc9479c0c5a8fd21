-- Resume offset of every unfinished paged fetch run.
WITH audit AS (
  SELECT * FROM (
    -- the run audit, repeated here so the file stands alone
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
    runs AS (SELECT run_id, any_value(feed) AS feed, any_value(season) AS season FROM feed_pages GROUP BY run_id),
    judged AS (
      SELECT r.*,
             EXISTS (SELECT 1 FROM pages p WHERE p.run_id = r.run_id AND NOT p.valid) AS malformed,
             EXISTS (SELECT 1 FROM feed_pages f WHERE f.run_id = r.run_id
                     AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.run_id = f.run_id AND a.start = f.start)) AS failed,
             (SELECT min(start) FROM pages p WHERE p.run_id = r.run_id AND p.valid AND p.n = 0) AS end_start
      FROM runs r
    )
    SELECT j.*, NOT malformed AND NOT failed AND end_start IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM pages p WHERE p.run_id = j.run_id AND p.start > end_start)
             AND NOT EXISTS (SELECT 1 FROM pages p WHERE p.run_id = j.run_id AND p.start < end_start
                             AND (p.start % 1000 <> 0 OR NOT p.valid OR p.n = 0))
             AND (SELECT count(*) FROM pages p WHERE p.run_id = j.run_id AND p.start < end_start) = end_start / 1000
             AS finished
    FROM judged j
  )
),
valid_pages AS (
  SELECT run_id, start, n FROM (
    SELECT a.run_id, a.start,
           CASE WHEN json_valid(a.body) THEN CASE WHEN json_type(a.body::JSON) = 'ARRAY' THEN json_array_length(a.body::JSON) END END AS n
    FROM (SELECT run_id, start, arg_max(body, fetched_at) AS body FROM feed_pages WHERE status = 200 GROUP BY run_id, start) a
  ) WHERE n IS NOT NULL
),
resumed AS (
  SELECT u.run_id, u.feed, u.season,
         (SELECT min(k * 1000) FROM range(0, 100000) g(k)
          WHERE NOT EXISTS (SELECT 1 FROM valid_pages v WHERE v.run_id = u.run_id AND v.start = k * 1000)) AS next_start
  FROM audit u WHERE u.feed IN ('charts', 'plays', 'participation') AND NOT u.finished
)
SELECT run_id, feed, season, CAST(next_start AS BIGINT) AS next_start,
       CAST((SELECT count(*) FROM valid_pages v WHERE v.run_id = r.run_id AND v.n > 0 AND v.start < r.next_start) AS BIGINT) AS pages_done
FROM resumed r
