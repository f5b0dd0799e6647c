SELECT *, rank() OVER (PARTITION BY domain_code, title_prefix
                       ORDER BY count_views DESC NULLS LAST)::INT AS prefix_rank
FROM (
    SELECT domain_code,
           coalesce(nullif(regexp_extract(page_title, '^[A-Za-z]+:'), ''), 'article')
               AS title_prefix,
           page_title, count_views
    FROM overall_ranks WHERE page_title IS NOT NULL
)
QUALIFY prefix_rank <= 25
