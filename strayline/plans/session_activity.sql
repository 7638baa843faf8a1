-- Signed-in sessions: first user, first and last time, requests and distinct pages.
WITH records AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") AS copy_no
        FROM access_log
    ) WHERE copy_no = 1
),
texts AS (
    SELECT topic, "partition", "offset", "timestamp" AS queue_time, try(decode(value)) AS txt FROM records
),
decoded AS (
    SELECT topic, "partition", "offset", queue_time,
           txt->>'$.ip' AS ip, txt->>'$.user' AS user_name, txt->>'$.http_method' AS http_method,
           txt->>'$.url' AS url, CAST(txt->'$.parameter' AS MAP(VARCHAR, VARCHAR)) AS parameter,
           to_timestamp(CAST(txt->>'$.timestamp' AS BIGINT)) AS event_time,
           nullif(txt->>'$.session_id', 'None') AS session_id
    FROM texts
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
)
SELECT session_id, arg_min(user_name, (event_time, "partition", "offset")) AS user_name,
       min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS requests, count(DISTINCT url) AS urls
FROM decoded WHERE session_id IS NOT NULL AND event_time IS NOT NULL GROUP BY session_id
