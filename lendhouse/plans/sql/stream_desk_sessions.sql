-- Each customer's runs of events without a pause of more than 30 minutes.
-- uses: logged_moves
WITH paused AS (
    SELECT
        *,
        event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS after_pause
    FROM logged_moves
)
SELECT
    customer_id,
    min(event_ts) AS first_event_at,
    max(event_ts) AS last_event_at,
    count(*) FILTER (action_type = 'Leihe') AS loan_count,
    count(*) FILTER (action_type = 'Rückgabe') AS return_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_ts) AS visit_no FROM paused)
GROUP BY customer_id, visit_no
