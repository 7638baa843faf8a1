-- Traffic per UTC day.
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
SELECT CAST(event_time AS DATE) AS day, count(*) AS requests, count(DISTINCT ip) AS clients,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN user_name <> 'AnonymousUser' THEN user_name END) AS members,
       count(*) FILTER (WHERE http_method = 'POST') AS posts
FROM decoded GROUP BY CAST(event_time AS DATE)
