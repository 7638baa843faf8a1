-- Every shelter with district and province names and numeric coordinates.
SELECT s.st_cd, s.care_nm, s.care_tel, s.sigungu_cd, d.sigungu_nm, d.sido_cd, d.sido_nm,
       CASE WHEN regexp_full_match(trim(s.latitude), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(s.latitude) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(s.longitude), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(s.longitude) AS DOUBLE) END AS longitude
FROM shelters s LEFT JOIN districts d ON s.sigungu_cd = d.sigungu_cd
