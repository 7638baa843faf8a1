-- Status changes between consecutive readable fetches that list a notice.
WITH fetches AS (SELECT * FROM notice_landing WHERE http_status = 200),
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
),
listed AS (
    SELECT e->>'$.desertionNo' AS desertion_no, fetch_id, fetched_at,
           arg_min(e->>'$.processState', pos) AS state
    FROM items WHERE e->>'$.desertionNo' IS NOT NULL
    GROUP BY 1, 2, 3
),
ordered AS (
    SELECT *, lag(state) OVER w AS from_state, row_number() OVER w AS n
    FROM listed WINDOW w AS (PARTITION BY desertion_no ORDER BY fetched_at, fetch_id)
)
SELECT desertion_no, fetch_id, fetched_at, from_state, state AS to_state
FROM ordered WHERE n > 1 AND from_state IS DISTINCT FROM state
