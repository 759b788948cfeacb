WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, ts AS began, ts FROM e WHERE event_type = 'signup'),
s2 AS (SELECT DISTINCT user_id, began, e.ts FROM s1 JOIN e USING (user_id) WHERE event_type = 'view' AND e.ts > s1.ts AND e.ts <= began + INTERVAL 24 HOUR),
s3 AS (SELECT DISTINCT user_id, began, e.ts FROM s2 JOIN e USING (user_id) WHERE event_type = 'click' AND e.ts > s2.ts AND e.ts <= began + INTERVAL 24 HOUR),
s4 AS (SELECT DISTINCT user_id, began, e.ts FROM s3 JOIN e USING (user_id) WHERE event_type = 'purchase' AND e.ts > s3.ts AND e.ts <= began + INTERVAL 24 HOUR)
SELECT 1 AS Step, 'signup' AS EventType, count(DISTINCT user_id) AS Users FROM s1 UNION ALL
SELECT 2, 'view', count(DISTINCT user_id) FROM s2 UNION ALL
SELECT 3, 'click', count(DISTINCT user_id) FROM s3 UNION ALL
SELECT 4, 'purchase', count(DISTINCT user_id) FROM s4
