SELECT domain_code, sum(count_views)::BIGINT AS count_views, page_title,
       rank() OVER (PARTITION BY domain_code
                    ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
FROM view_counts GROUP BY domain_code, page_title
