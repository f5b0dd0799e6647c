SELECT daily.*, count(hourly.hour_ts) AS hours_listed,
       coalesce(sum(hourly.count_views), 0)::BIGINT AS listed_views
FROM daily_file_ranks AS daily
LEFT JOIN (SELECT * FROM hourly_file_ranks WHERE domain_rank <= 25) AS hourly
    ON daily.view_date = hourly.hour_ts::DATE
    AND daily.domain_code IS NOT DISTINCT FROM hourly.domain_code
    AND daily.page_title IS NOT DISTINCT FROM hourly.page_title
WHERE daily.domain_rank <= 25
GROUP BY ALL
