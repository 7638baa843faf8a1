-- Friendliness of every notice's remarks.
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
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY e->>'$.desertionNo' ORDER BY fetched_at DESC, fetch_id DESC, pos ASC) AS n
        FROM items WHERE e->>'$.desertionNo' IS NOT NULL
    ) WHERE n = 1
),
current_notices AS (
    SELECT e->>'$.desertionNo' AS desertion_no, fetch_id, req_day, e->>'$.kindCd' AS kind_cd,
           CASE WHEN strpos(e->>'$.kindCd', ' ') > 0 THEN substr(e->>'$.kindCd', strpos(e->>'$.kindCd', ' ') + 1) END AS kind_nm,
           e->>'$.colorCd' AS color_cd,
           coalesce((CASE WHEN regexp_matches(e->>'$.colorCd', '흰|백|크림|화이트|아이보리|하양|하얀|백구|희|white') THEN '흰' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '노랑|노란|누런|누렁|황|금|골드|베이지') THEN '금' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '갈|브라운|밤|초코|고동|커피|탄|쵸코') THEN '갈' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '회|실버|그레이') THEN '회' ELSE '' END ||
        CASE WHEN regexp_matches(e->>'$.colorCd', '검|흑|블랙') THEN '검' ELSE '' END), '') AS color,
           e->>'$.age' AS age_text, e->>'$.weight' AS weight_text, e->>'$.sexCd' AS sex, e->>'$.neuterYn' AS neuter_yn,
           e->>'$.processState' AS process_state, e->>'$.happenDt' AS happen_dt, e->>'$.noticeSdt' AS notice_dt,
           e->>'$.happenPlace' AS happen_place, e->>'$.specialMark' AS special_mark, e->>'$.careNm' AS care_nm,
           e->>'$.careTel' AS care_tel, e->>'$.filename' AS profile
    FROM latest
),
hits AS (
    SELECT n.desertion_no, n.special_mark, x.term_id, x.list_nm, x.term
    FROM current_notices n JOIN lexicon x ON strpos(n.special_mark, x.term) > 0
),
pairs AS (
    SELECT t.desertion_no, t.list_nm, i.term_id AS intensifier_id, t.term_id, i.term AS intensifier, t.term
    FROM hits t JOIN hits i ON i.desertion_no = t.desertion_no AND i.list_nm = 'intensifier'
    WHERE t.list_nm IN ('friendly', 'unfriendly')
      AND (regexp_matches(t.special_mark, regexp_escape(i.term) || '[\t\n\x0B\f\r\x{85}\p{Z}]?' || regexp_escape(t.term))
           OR regexp_matches(t.special_mark, regexp_escape(t.term) || '[\t\n\x0B\f\r\x{85}\p{Z}]?' || regexp_escape(i.term)))
),
scores AS (
    SELECT n.desertion_no,
        CAST((SELECT count(*) FROM hits h WHERE h.desertion_no = n.desertion_no AND h.list_nm = 'friendly') AS INTEGER) AS friendly,
        CAST((SELECT count(*) FROM hits h WHERE h.desertion_no = n.desertion_no AND h.list_nm = 'unfriendly') AS INTEGER) AS unfriendly,
        CAST((SELECT count(*) FROM pairs p WHERE p.desertion_no = n.desertion_no AND p.list_nm = 'friendly') AS INTEGER) AS friendly_pairs,
        CAST((SELECT count(*) FROM pairs p WHERE p.desertion_no = n.desertion_no AND p.list_nm = 'unfriendly') AS INTEGER) AS unfriendly_pairs,
        CAST((SELECT count(*) FROM hits h WHERE h.desertion_no = n.desertion_no AND h.list_nm = 'ailment') AS INTEGER) AS ailments
    FROM current_notices n
)
SELECT desertion_no, friendly, unfriendly, friendly_pairs, unfriendly_pairs,
       friendly - unfriendly + friendly_pairs - unfriendly_pairs AS affinity
FROM scores
