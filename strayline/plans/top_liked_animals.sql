-- The ten animals liked by the most members.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, desertion_no ORDER BY lp_id DESC) AS n
        FROM pet_likes WHERE desertion_no IS NOT NULL
    ) WHERE n = 1
),
summary AS (
    SELECT desertion_no, count(*) AS likers, avg(star) AS avg_star FROM kept GROUP BY desertion_no
)
SELECT CAST(row_number() OVER (ORDER BY likers DESC, desertion_no) AS INTEGER) AS rank, desertion_no, likers, avg_star
FROM summary ORDER BY likers DESC, desertion_no LIMIT 10
