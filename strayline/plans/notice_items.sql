-- One row per listed item of every stored readable notice document.
WITH stored AS (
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
SELECT req_day, page_no, fetch_id, CAST(pos AS INTEGER) AS pos, e->>'$.desertionNo' AS desertionNo, e->>'$.filename' AS filename, e->>'$.happenDt' AS happenDt, e->>'$.happenPlace' AS happenPlace, e->>'$.kindCd' AS kindCd, e->>'$.colorCd' AS colorCd, e->>'$.age' AS age, e->>'$.weight' AS weight, e->>'$.noticeNo' AS noticeNo, e->>'$.noticeSdt' AS noticeSdt, e->>'$.noticeEdt' AS noticeEdt, e->>'$.popfile' AS popfile, e->>'$.processState' AS processState, e->>'$.sexCd' AS sexCd, e->>'$.neuterYn' AS neuterYn, e->>'$.specialMark' AS specialMark, e->>'$.careNm' AS careNm, e->>'$.careTel' AS careTel, e->>'$.careAddr' AS careAddr, e->>'$.orgNm' AS orgNm FROM items
