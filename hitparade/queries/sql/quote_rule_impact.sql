WITH literal_lines AS (
    SELECT line_text, nullif(split_part(line_text, ' ', 1), '') AS domain_code,
           nullif(split_part(line_text, ' ', 2), '') AS page_title,
           try_cast(regexp_extract(split_part(line_text, ' ', 3), '^[+-]?[0-9]+$') AS BIGINT)
               AS count_views
    FROM line_fields
),
other_ranks AS (
    SELECT hour_ts::DATE AS view_date, domain_code, page_title,
           sum(count_views)::BIGINT AS count_views,
           rank() OVER (PARTITION BY hour_ts::DATE, domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
    FROM (FROM dump_lines JOIN hourly_files USING (file_path) JOIN literal_lines USING (line_text))
    ANTI JOIN (FROM blocklist_lines JOIN literal_lines USING (line_text))
        USING (domain_code, page_title)
    GROUP BY hour_ts::DATE, domain_code, page_title
    QUALIFY domain_rank <= 25
)
SELECT coalesce(a.view_date, b.view_date) AS view_date,
       coalesce(a.domain_code, b.domain_code) AS domain_code,
       coalesce(a.page_title, b.page_title) AS page_title,
       a.domain_rank AS old_rank, b.domain_rank AS new_rank,
       a.count_views AS old_views, b.count_views AS new_views
FROM (SELECT * FROM daily_file_ranks WHERE domain_rank <= 25) AS a
FULL JOIN other_ranks AS b
    ON a.view_date = b.view_date
    AND a.domain_code IS NOT DISTINCT FROM b.domain_code
    AND a.page_title IS NOT DISTINCT FROM b.page_title
WHERE old_rank IS DISTINCT FROM new_rank OR old_views IS DISTINCT FROM new_views
