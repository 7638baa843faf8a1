-- Days 1 to 364 before the run date whose stored body is missing or unreadable, per page.
WITH days AS (
    SELECT strftime(DATE '2023-01-01' - INTERVAL (d) DAY, '%Y%m%d') AS req_day FROM range(1, 365) t(d)
),
pages AS (SELECT DISTINCT page_no FROM notice_landing),
stored AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY req_day, page_no ORDER BY fetched_at DESC, fetch_id DESC) AS n
        FROM notice_landing WHERE http_status = 200
    ) WHERE n = 1
),
fetches AS (SELECT * FROM stored),
parsed AS (
    SELECT fetch_id, req_day, page_no, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.response.body.items') END AS items
    FROM fetches
),
classified AS (
    SELECT *, CASE WHEN json_type(items) = 'OBJECT' THEN json_extract(items, '$.item') END AS item FROM parsed
),
readable AS (
    SELECT fetch_id, req_day, page_no, fetched_at,
        CASE WHEN json_type(items) = 'VARCHAR' AND items->>'$' = '' THEN []
             WHEN json_type(item) = 'OBJECT' THEN [item]
             WHEN json_type(item) = 'ARRAY'
                  AND coalesce(list_bool_and(list_transform(json_extract(item, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
                  THEN json_extract(item, '$[*]')
        END AS elements
    FROM classified
),
items AS (
    SELECT fetch_id, req_day, page_no, fetched_at, unnest(elements) AS e, generate_subscripts(elements, 1) - 1 AS pos
    FROM readable WHERE elements IS NOT NULL
)
SELECT d.req_day, p.page_no, CASE WHEN r.fetch_id IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM days d CROSS JOIN pages p
LEFT JOIN readable r ON r.req_day = d.req_day AND r.page_no = p.page_no
WHERE r.fetch_id IS NULL OR r.elements IS NULL
