-- One chart row per movie, day and area: latest load, then larger audience, then better rank.
SELECT movie_code, std_date, area_cd, rank, audi_cnt, sales_amt, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_code, std_date, area_cd
                                 ORDER BY loaded_at DESC, audi_cnt DESC, rank ASC NULLS LAST, sales_amt DESC) AS n
    FROM box_office_daily
) WHERE n = 1
