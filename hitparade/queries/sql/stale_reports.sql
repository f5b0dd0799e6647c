WITH period_rows AS (
    SELECT grain, period_start, domain_code, page_title, count_views,
           arrived_at > modified_at AS is_late
    FROM unblocked
    JOIN period_hours USING (hour_ts)
    JOIN report_objects ON object_path = report_folder || '/_SUCCESS'
),
kept AS (
    SELECT with_late, grain, period_start, domain_code, page_title, sum(count_views) AS views,
           rank() OVER (PARTITION BY with_late, grain, period_start, domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST) AS place
    FROM (
        SELECT *, true AS with_late FROM period_rows
        UNION ALL
        SELECT *, false FROM period_rows WHERE NOT is_late
    )
    GROUP BY with_late, grain, period_start, domain_code, page_title
    QUALIFY place <= 25
),
changes AS (
    SELECT coalesce(a.grain, b.grain) AS grain,
           coalesce(a.period_start, b.period_start) AS period_start,
           count(*) FILTER (a.place IS NULL) AS entered_pages,
           count(*) FILTER (b.place IS NULL) AS left_pages,
           count(a.place + b.place) FILTER (a.place <> b.place OR a.views IS DISTINCT FROM b.views)
               AS changed_pages
    FROM (SELECT * FROM kept WHERE NOT with_late) AS a
    FULL JOIN (SELECT * FROM kept WHERE with_late) AS b
        ON a.grain = b.grain AND a.period_start = b.period_start
        AND a.domain_code IS NOT DISTINCT FROM b.domain_code
        AND a.page_title IS NOT DISTINCT FROM b.page_title
    GROUP BY 1, 2
)
SELECT *
FROM (SELECT grain, period_start, count(*) AS late_rows FROM period_rows WHERE is_late GROUP BY ALL)
JOIN changes USING (grain, period_start)
