-- Newest successful detail page per movie code.
SELECT movie_code, page_id, url, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_code ORDER BY fetched_at DESC, page_id DESC) AS n
    FROM web_pages WHERE movie_code IS NOT NULL AND http_status = 200
) WHERE n = 1
