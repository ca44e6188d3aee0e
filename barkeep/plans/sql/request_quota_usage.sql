WITH requests AS (
    SELECT
        list_id, fetched_at::DATE AS day, attempt, fetched_at,
        count(*) OVER (
            PARTITION BY list_id, fetched_at::DATE ORDER BY epoch_us(fetched_at) RANGE 59999999 PRECEDING
        ) AS in_minute,
        row_number() OVER (PARTITION BY list_id, fetched_at::DATE ORDER BY fetched_at) AS place
    FROM (SELECT DISTINCT response_id, run_id, attempt, fetched_at FROM responses) JOIN flow_runs USING (run_id)
)
SELECT
    list_id, day, count(*) AS n_requests, count(*) FILTER (attempt > 1) AS n_retries,
    max(in_minute) AS peak_per_minute, min(fetched_at) FILTER (place = 26) AS over_quota_at
FROM requests
GROUP BY list_id, day
