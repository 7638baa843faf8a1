-- Each movie's chart run over the deduplicated chart rows.
WITH chart AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_code, std_date, area_cd
                                     ORDER BY loaded_at DESC, audi_cnt DESC, rank ASC NULLS LAST, sales_amt DESC) AS n
        FROM box_office_daily
    ) WHERE n = 1
)
SELECT c.movie_code, any_value(m.movie_name) AS movie_name, min(c.std_date) AS first_day, max(c.std_date) AS last_day,
       count(DISTINCT c.std_date) AS chart_days, CAST(min(c.rank) AS INTEGER) AS best_rank,
       CAST(sum(c.audi_cnt) AS BIGINT) AS audience,
       CASE WHEN any_value(m.open_date) IS NULL THEN NULL
            ELSE count(DISTINCT CASE WHEN c.std_date < m.open_date THEN c.std_date END) END AS days_before_open
FROM chart c LEFT JOIN movies m ON c.movie_code = m.movie_code
GROUP BY c.movie_code
