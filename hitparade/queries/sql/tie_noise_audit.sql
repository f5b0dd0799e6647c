WITH placed AS (
    SELECT *, dense_rank() OVER by_views AS level, row_number() OVER by_views AS place,
           least(count(*) OVER (PARTITION BY view_date, domain_code), 25) AS exact_rows
    FROM daily_ranks
    WINDOW by_views AS (PARTITION BY view_date, domain_code ORDER BY count_views DESC NULLS LAST)
),
with_cut AS (
    SELECT *, max(count_views) FILTER (place = exact_rows)
                  OVER (PARTITION BY view_date, domain_code) AS cut_views
    FROM placed
)
SELECT view_date, domain_code, count(*) AS page_count, exact_rows,
       count(*) FILTER (domain_rank <= 25) AS rank_rows,
       count(*) FILTER (level <= 25) AS dense_rows, cut_views,
       count(*) FILTER (count_views IS NOT DISTINCT FROM cut_views) AS tied_at_cut
FROM with_cut GROUP BY view_date, domain_code, exact_rows, cut_views
