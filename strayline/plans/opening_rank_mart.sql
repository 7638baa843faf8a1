-- Opening-rank mart: did a movie open at rank one, and was its rank worse a week later?
WITH charted AS (
    SELECT d.movie_code, d.rank, d.std_date, m.open_date
    FROM box_office_daily d JOIN movies m ON d.movie_code = m.movie_code
),
first_day AS (SELECT movie_code, rank AS r0 FROM charted WHERE std_date = open_date),
week_later AS (SELECT movie_code, rank AS r7 FROM charted WHERE std_date = CAST(open_date + INTERVAL 7 DAY AS DATE)),
flags AS (
    SELECT f.movie_code,
           CASE WHEN r0 = 1 THEN 'Y' WHEN r0 IS NOT NULL THEN 'N' END AS open_first_rank_yn,
           CASE WHEN r0 < r7 THEN 'Y' WHEN r0 >= r7 THEN 'N' END AS sec_week_rank_drop
    FROM first_day f JOIN week_later w ON f.movie_code = w.movie_code
)
SELECT m.movie_code, m.movie_name, m.hit_grade, f.open_first_rank_yn, f.sec_week_rank_drop
FROM movies m JOIN flags f ON m.movie_code = f.movie_code
WHERE m.movie_name IS NOT NULL AND m.hit_grade IS NOT NULL
  AND f.open_first_rank_yn IS NOT NULL AND f.sec_week_rank_drop IS NOT NULL
