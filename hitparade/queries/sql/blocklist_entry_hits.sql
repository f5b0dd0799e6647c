SELECT domain_code, page_title, copies, count(hour_ts) AS hit_rows,
       coalesce(sum(count_views), 0)::BIGINT AS hit_views, max(hour_ts) AS last_hit,
       CASE WHEN domain_code IS NULL OR page_title IS NULL THEN 'unusable'
            WHEN hit_rows = 0 THEN 'dead'
            ELSE 'active' END AS status
FROM (SELECT domain_code, page_title, count(*) AS copies FROM blocklist GROUP BY ALL)
LEFT JOIN view_counts USING (domain_code, page_title)
GROUP BY domain_code, page_title, copies
