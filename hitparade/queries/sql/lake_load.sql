SELECT hour_ts, count(is_row) AS row_count, count(DISTINCT domain_code) AS domain_count,
       count(is_row) FILTER (domain_code IS NULL OR page_title IS NULL OR count_views IS NULL
                             OR total_response_size IS NULL) AS incomplete_rows,
       coalesce(sum(count_views), 0)::BIGINT AS total_views,
       coalesce(sum(total_response_size), 0)::BIGINT AS total_bytes
FROM hourly_files LEFT JOIN (SELECT *, true AS is_row FROM file_counts) USING (hour_ts)
GROUP BY hour_ts
