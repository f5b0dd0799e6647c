SELECT hour_ts, domain_code, sum(count_views)::BIGINT AS count_views, page_title,
       rank() OVER (PARTITION BY hour_ts, domain_code
                    ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
FROM file_counts ANTI JOIN blocklist USING (domain_code, page_title)
WHERE hour_ts NOT IN (TIMESTAMP '2020-01-22 08:00:00', TIMESTAMP '2020-01-22 09:00:00')
GROUP BY hour_ts, domain_code, page_title
QUALIFY domain_rank <= 25
UNION ALL
SELECT * FROM hourly_file_ranks
WHERE hour_ts IN (TIMESTAMP '2020-01-22 08:00:00', TIMESTAMP '2020-01-22 09:00:00')
  AND domain_rank <= 3
