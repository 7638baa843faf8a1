-- Age in weeks of the eligible animals: from the remarks, else from the birth year.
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
eligible AS (
    SELECT desertion_no, special_mark,
           2022 - TRY_CAST(translate(trim(age_text, '(년생)'), '０１２３４５６７８９', '0123456789') AS INTEGER) AS age_years
    FROM current_notices
    WHERE process_state = '보호중' AND strpos(kind_cd, '개') > 0 AND regexp_matches(age_text, '\p{Nd}{4}\(년생\)')
),
weeks AS (
    SELECT desertion_no, CAST(age_years AS INTEGER) AS age_years,
           coalesce(TRY_CAST(translate(nullif(regexp_extract(nullif(regexp_extract(special_mark, '\p{Nd}+(\.\p{Nd}+)*개월'), ''), '\p{Nd}+(\.\p{Nd}+)?'), ''), '０１２３４５６７８９', '0123456789') AS DOUBLE) * 4.5, TRY_CAST(translate(nullif(regexp_extract(nullif(regexp_extract(special_mark, '\p{Nd}+(\.\p{Nd}+)*주'), ''), '\p{Nd}+(\.\p{Nd}+)?'), ''), '０１２３４５６７８９', '0123456789') AS DOUBLE), TRY_CAST(translate(nullif(regexp_extract(nullif(regexp_extract(special_mark, '\p{Nd}+(\.\p{Nd}+)*일'), ''), '\p{Nd}+(\.\p{Nd}+)?'), ''), '０１２３４５６７８９', '0123456789') AS DOUBLE) / 7.0) AS text_weeks
    FROM eligible
)
SELECT desertion_no, age_years, text_weeks,
       coalesce(text_weeks, CASE WHEN age_years = 0 THEN 27.0 ELSE age_years * 52.0 END) AS age_weeks
FROM weeks
