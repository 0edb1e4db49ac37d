-- Updates received after an update with a greater id, and how far behind.
WITH u AS (SELECT DISTINCT update_id, received_at FROM award_updates),
s AS (
  SELECT update_id, received_at,
         min(received_at) OVER (ORDER BY update_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM u
)
SELECT update_id, received_at, CAST((epoch_us(received_at) - epoch_us(later)) // 1000000 AS BIGINT) AS lag_seconds
FROM s WHERE later < received_at
