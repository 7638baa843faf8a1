-- The ordered neighbour list of every training animal.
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
),
eligible AS (
    SELECT n.*, TRY_CAST(translate(trim(n.age_text, '(년생)'), '０１２３４５６７８９', '0123456789') AS INTEGER) AS birth_year,
           coalesce(TRY_CAST(translate(nullif(regexp_extract(nullif(regexp_extract(n.special_mark, '\p{Nd}+(\.\p{Nd}+)*개월'), ''), '\p{Nd}+(\.\p{Nd}+)?'), ''), '０１２３４５６７８９', '0123456789') AS DOUBLE) * 4.5, TRY_CAST(translate(nullif(regexp_extract(nullif(regexp_extract(n.special_mark, '\p{Nd}+(\.\p{Nd}+)*주'), ''), '\p{Nd}+(\.\p{Nd}+)?'), ''), '０１２３４５６７８９', '0123456789') AS DOUBLE), TRY_CAST(translate(nullif(regexp_extract(nullif(regexp_extract(n.special_mark, '\p{Nd}+(\.\p{Nd}+)*일'), ''), '\p{Nd}+(\.\p{Nd}+)?'), ''), '０１２３４５６７８９', '0123456789') AS DOUBLE) / 7.0) AS text_weeks
    FROM current_notices n
    WHERE n.process_state = '보호중' AND strpos(n.kind_cd, '개') > 0 AND regexp_matches(n.age_text, '\p{Nd}{4}\(년생\)')
),
features AS (
    SELECT e.desertion_no, e.birth_year, CAST(2022 - e.birth_year AS INTEGER) AS age_years,
           coalesce(e.text_weeks, CASE WHEN 2022 - e.birth_year = 0 THEN 27.0 ELSE (2022 - e.birth_year) * 52.0 END) AS age_weeks,
           TRY_CAST(translate(nullif(regexp_extract(e.weight_text, '\p{Nd}+(\.\p{Nd}+)?'), ''), '０１２３４５６７８９', '0123456789') AS DOUBLE) AS weight_kg,
           s.friendly - s.unfriendly + s.friendly_pairs - s.unfriendly_pairs AS affinity,
           CAST(7 - s.ailments AS INTEGER) AS health,
           CASE WHEN e.sex = 'F' THEN 1 ELSE 0 END AS sex_f, CASE WHEN e.sex = 'M' THEN 1 ELSE 0 END AS sex_m,
           CASE WHEN e.sex = 'Q' THEN 1 ELSE 0 END AS sex_q, CASE WHEN e.neuter_yn = 'N' THEN 1 ELSE 0 END AS neuter_n,
           CASE WHEN e.neuter_yn = 'U' THEN 1 ELSE 0 END AS neuter_u, CASE WHEN e.neuter_yn = 'Y' THEN 1 ELSE 0 END AS neuter_y
    FROM eligible e JOIN scores s ON e.desertion_no = s.desertion_no
),
training AS (
    SELECT * FROM features WHERE age_weeks IS NOT NULL AND weight_kg IS NOT NULL AND affinity IS NOT NULL AND health IS NOT NULL
),
bounds AS (
    SELECT min(age_weeks) AS a0, max(age_weeks) AS a1, min(weight_kg) AS w0, max(weight_kg) AS w1,
           CAST(min(affinity) AS DOUBLE) AS f0, CAST(max(affinity) AS DOUBLE) AS f1,
           CAST(min(health) AS DOUBLE) AS h0, CAST(max(health) AS DOUBLE) AS h1
    FROM training
),
scaled AS (
    SELECT t.desertion_no, [
        CASE WHEN a1 = a0 THEN 0.0 ELSE (age_weeks - a0) / (a1 - a0) END,
        CASE WHEN w1 = w0 THEN 0.0 ELSE (weight_kg - w0) / (w1 - w0) END,
        CASE WHEN f1 = f0 THEN 0.0 ELSE (affinity - f0) / (f1 - f0) END,
        CASE WHEN h1 = h0 THEN 0.0 ELSE (health - h0) / (h1 - h0) END] AS vec
    FROM training t CROSS JOIN bounds
),
all_pairs AS (
    SELECT a.desertion_no, b.desertion_no AS neighbor_no,
           CASE WHEN list_dot_product(a.vec, a.vec) = 0 OR list_dot_product(b.vec, b.vec) = 0 THEN 0.0
                ELSE list_dot_product(a.vec, b.vec) / sqrt(list_dot_product(a.vec, a.vec) * list_dot_product(b.vec, b.vec)) END AS cosine
    FROM scaled a JOIN scaled b ON a.desertion_no <> b.desertion_no
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY desertion_no ORDER BY round(cosine, 9) DESC, neighbor_no) AS rank FROM all_pairs
),
edges AS (SELECT desertion_no, neighbor_no, CAST(rank AS INTEGER) AS rank, cosine FROM ranked WHERE rank <= 10)
SELECT desertion_no, list(neighbor_no ORDER BY rank) AS neighbors FROM edges GROUP BY desertion_no
