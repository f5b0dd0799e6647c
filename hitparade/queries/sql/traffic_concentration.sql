WITH pages AS (
    SELECT domain_code, page_title, sum(count_views) AS views
    FROM unblocked WHERE count_views > 0 GROUP BY ALL
),
running AS (
    SELECT *, row_number() OVER by_views AS place, sum(views) OVER by_views AS reached,
           sum(views) OVER (PARTITION BY domain_code) AS total
    FROM pages
    WINDOW by_views AS (PARTITION BY domain_code ORDER BY views DESC, page_title)
)
SELECT domain_code, count(*) AS page_count, sum(views)::BIGINT AS total_views,
       sum(views) FILTER (place <= 25) / sum(views) AS top_share,
       min(place) FILTER (2 * reached >= total) AS pages_for_half,
       min(place) FILTER (10 * reached >= 9 * total) AS pages_for_90,
       median(views::DOUBLE) AS median_views
FROM running GROUP BY domain_code
