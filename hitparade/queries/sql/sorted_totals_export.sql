SELECT row_number() OVER (ORDER BY domain_code NULLS LAST, count_views DESC NULLS LAST,
                                   page_title NULLS LAST) AS line_no,
       domain_code, count_views, page_title
FROM overall_ranks
