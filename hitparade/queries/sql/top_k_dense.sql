SELECT *, dense_rank() OVER (PARTITION BY view_date, domain_code
                             ORDER BY count_views DESC NULLS LAST)::INT AS domain_rank
FROM (SELECT * EXCLUDE (domain_rank) FROM daily_ranks)
QUALIFY domain_rank <= 25
