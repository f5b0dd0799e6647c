SELECT domain_code, page_title, count(*) AS days_listed, min(domain_rank) AS best_rank,
       count(*) FILTER (domain_rank = 1) AS days_first,
       min(view_date) AS first_date, max(view_date) AS last_date,
       sum(count_views)::BIGINT AS listed_views
FROM daily_ranks WHERE domain_rank <= 25
GROUP BY domain_code, page_title
