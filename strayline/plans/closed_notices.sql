-- Cleaned notices whose case is closed.
WITH stored AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY req_day, page_no ORDER BY fetched_at DESC, fetch_id DESC) AS n
        FROM notice_landing WHERE http_status = 200
    ) WHERE n = 1
),
fetches AS (SELECT * FROM stored WHERE req_day BETWEEN strftime(DATE '2023-01-01' - INTERVAL 20 DAY, '%Y%m%d') AND strftime(DATE '2023-01-01' - INTERVAL 1 DAY, '%Y%m%d')),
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
daily AS (
SELECT e->>'$.desertionNo' AS desertion_no, coalesce((CASE WHEN regexp_matches(e->>'$.colorCd', '흰|백|크림|화이트|아이보리|하양|하얀|백구|희|white') THEN '흰' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '노랑|노란|누런|누렁|황|금|골드|베이지') THEN '금' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '갈|브라운|밤|초코|고동|커피|탄|쵸코') THEN '갈' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '회|실버|그레이') THEN '회' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '검|흑|블랙') THEN '검' ELSE '' END), '') AS color, e->>'$.sexCd' AS sex,
       CASE WHEN strpos(e->>'$.kindCd', ' ') > 0 THEN substr(e->>'$.kindCd', strpos(e->>'$.kindCd', ' ') + 1) END AS kind_nm, CASE WHEN strpos(e->>'$.age', '(') > 0 THEN substr(e->>'$.age', 1, strpos(e->>'$.age', '(') - 1) ELSE e->>'$.age' END AS age, CASE WHEN strpos(e->>'$.weight', '(') > 0 THEN substr(e->>'$.weight', 1, strpos(e->>'$.weight', '(') - 1) ELSE e->>'$.weight' END AS weight,
       e->>'$.neuterYn' AS neuter_yn, e->>'$.processState' AS process_state, e->>'$.happenDt' AS happen_dt,
       e->>'$.happenPlace' AS happen_place, e->>'$.specialMark' AS special_mark, e->>'$.filename' AS profile,
       CAST(s.st_cd AS VARCHAR) AS st_cd, '20230101' AS std_date, e->>'$.noticeSdt' AS notice_dt
FROM items LEFT JOIN shelters s ON e->>'$.careTel' = s.care_tel
)
SELECT * FROM daily WHERE starts_with(process_state, '종료')
