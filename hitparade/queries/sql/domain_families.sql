WITH RECURSIVE lists AS (
    SELECT domain_code, page_title FROM viewed_pages GROUP BY domain_code, page_title
    QUALIFY row_number() OVER (PARTITION BY domain_code
                               ORDER BY sum(count_views) DESC, page_title) <= 25
),
links AS (
    SELECT a.domain_code, b.domain_code AS other
    FROM lists AS a JOIN lists AS b USING (page_title)
    WHERE a.domain_code <> b.domain_code
    GROUP BY ALL HAVING count(*) >= 5
),
reach AS (
    SELECT DISTINCT domain_code, domain_code AS reached FROM lists
    UNION
    SELECT reach.domain_code, links.other FROM reach JOIN links ON reach.reached = links.domain_code
)
SELECT domain_code, min(reached) AS family_code, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.domain_code = reach.domain_code) AS linked_domains
FROM reach GROUP BY domain_code
