-- The ten most requested urls per UTC day.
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
SELECT day, CAST(rank AS INTEGER) AS rank, url, requests FROM (
    SELECT day, url, requests, row_number() OVER (PARTITION BY day ORDER BY requests DESC, url) AS rank
    FROM (SELECT CAST(event_time AS DATE) AS day, url, count(*) AS requests FROM decoded
          WHERE event_time IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
