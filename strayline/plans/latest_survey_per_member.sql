-- Each member's most recent survey; the date is read from three text forms.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(std_date, '[0-9]{8}') THEN CAST(try_strptime(std_date, '%Y%m%d') AS DATE)
             WHEN regexp_full_match(std_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(std_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(std_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime(std_date, '%Y.%m.%d') AS DATE)
        END AS survey_date
    FROM surveys
)
SELECT user_id, sv_id, survey_date, weight_cd, age_cd, attr_cd, health_cd FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY survey_date DESC NULLS LAST, sv_id DESC) AS n FROM dated
) WHERE n = 1
