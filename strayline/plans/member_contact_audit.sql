-- Members whose phone, e-mail or required fields fail the sign-up checks.
WITH stripped AS (
    SELECT user_id,
        regexp_replace(tel, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS tel,
        regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS email,
        regexp_replace(name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS name,
        regexp_replace(addr, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS addr,
        regexp_replace(addr_detail, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS addr_detail
    FROM members
),
checked AS (
    SELECT user_id, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(tel, '\p{Nd}{3}-\p{Nd}{3,4}-\p{Nd}{4}'), false) THEN 'tel' END,
        CASE WHEN NOT coalesce(regexp_full_match(email, '(?i)[a-z0-9._%+-]+@([a-z0-9-]+\.)+[a-z]{2,}'), false) THEN 'email' END,
        CASE WHEN coalesce(name, '') = '' OR coalesce(addr, '') = '' OR coalesce(addr_detail, '') = '' THEN 'required' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM stripped
)
SELECT user_id, failed FROM checked WHERE len(failed) > 0
