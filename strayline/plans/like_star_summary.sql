-- Stars per animal, a member's repeated likes of one animal counted once (largest like id).
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, desertion_no ORDER BY lp_id DESC) AS n
        FROM pet_likes WHERE desertion_no IS NOT NULL
    ) WHERE n = 1
)
SELECT desertion_no, count(*) AS likers, count(star) AS rated, avg(star) AS avg_star
FROM kept GROUP BY desertion_no
