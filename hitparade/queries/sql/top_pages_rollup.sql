SELECT grain, period_start, domain_code, sum(count_views)::BIGINT AS count_views, page_title,
       rank() OVER (PARTITION BY grain, period_start, domain_code
                    ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
FROM (
    SELECT *, 'month' AS grain, date_trunc('month', hour_ts)::DATE AS period_start FROM unblocked
    UNION ALL
    SELECT *, 'year', date_trunc('year', hour_ts)::DATE FROM unblocked
)
GROUP BY grain, period_start, domain_code, page_title
QUALIFY domain_rank <= 25
