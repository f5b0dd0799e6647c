SELECT view_date, domain_code, rpad('1', length(count_views::TEXT)::INT, '0')::BIGINT AS band_floor,
       count(*) AS page_count, sum(count_views)::BIGINT AS band_views,
       sum(count_views) / sum(sum(count_views)) OVER (PARTITION BY view_date) AS day_share
FROM daily_ranks
WHERE count_views > 0
  AND view_date IN (SELECT hour_ts::DATE FROM delivered_hours GROUP BY 1 HAVING count(*) = 24)
GROUP BY 1, 2, 3
