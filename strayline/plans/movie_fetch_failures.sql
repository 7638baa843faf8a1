-- Movie page fetches that failed: bad status or no html.
SELECT page_id, movie_code, url, http_status, 'Fail' AS is_success, 'movie_score' AS job_type,
       CASE WHEN http_status <> 200 THEN 'http status ' || CAST(http_status AS VARCHAR) ELSE 'empty page' END AS error
FROM web_pages
WHERE movie_code IS NOT NULL AND (http_status <> 200 OR html IS NULL OR length(html) = 0)
