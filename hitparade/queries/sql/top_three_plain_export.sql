SELECT domain_code, sum(count_views)::BIGINT AS count_views, page_title,
       row_number() OVER (PARTITION BY domain_code
                          ORDER BY sum(count_views) DESC NULLS LAST,
                                   page_title NULLS LAST)::INT AS domain_rank
FROM unblocked_file_counts GROUP BY domain_code, page_title
QUALIFY domain_rank <= 3
