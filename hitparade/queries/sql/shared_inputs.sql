-- Inputs that several statements share. Each statement in this folder is run behind this clause.
WITH unblocked AS (
    SELECT * FROM view_counts ANTI JOIN blocklist USING (domain_code, page_title)
),
viewed_pages AS (
    SELECT * FROM unblocked
    WHERE count_views > 0 AND domain_code IS NOT NULL AND page_title IS NOT NULL
),
all_hours AS (
    SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM view_counts
),
delivered_hours AS (
    SELECT DISTINCT hour_ts FROM view_counts
),
overall_ranks AS (
    SELECT domain_code, sum(count_views)::BIGINT AS count_views, page_title,
           rank() OVER (PARTITION BY domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
    FROM unblocked GROUP BY domain_code, page_title
),
daily_ranks AS (
    SELECT hour_ts::DATE AS view_date, domain_code, sum(count_views)::BIGINT AS count_views,
           page_title,
           rank() OVER (PARTITION BY hour_ts::DATE, domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
    FROM unblocked GROUP BY hour_ts::DATE, domain_code, page_title
),
hourly_ranks AS (
    SELECT hour_ts, domain_code, sum(count_views)::BIGINT AS count_views, page_title,
           rank() OVER (PARTITION BY hour_ts, domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
    FROM unblocked GROUP BY hour_ts, domain_code, page_title
),
hourly_files AS (
    SELECT file_path, try_strptime(right(file_path, 18), '%Y%m%d-%H0000.gz') AS hour_ts
    FROM (SELECT DISTINCT file_path FROM dump_lines)
    WHERE file_path = strftime(hour_ts, '%Y/%Y-%m/pageviews-%Y%m%d-%H0000.gz')
),
line_fields AS (
    SELECT line_text,
           [nullif(regexp_replace(left(field, -1), '^"([^"]*)"?$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ' ', '"[^"]*" |"[^"]*$|[^ ]* ')] AS fields,
           [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL)
            FOR field IN fields] AS numbers
    FROM (SELECT line_text FROM dump_lines UNION SELECT line_text FROM blocklist_lines)
    WHERE regexp_matches(line_text, '[^ \t]')
),
file_counts AS (
    SELECT hour_ts, fields[1] AS domain_code, fields[2] AS page_title,
           numbers[3] AS count_views, numbers[4] AS total_response_size
    FROM dump_lines JOIN hourly_files USING (file_path) JOIN line_fields USING (line_text)
),
next_blocklist AS (
    SELECT fields[1] AS domain_code, fields[2] AS page_title
    FROM blocklist_lines JOIN line_fields USING (line_text)
),
unblocked_file_counts AS (
    SELECT * FROM file_counts ANTI JOIN next_blocklist USING (domain_code, page_title)
),
hourly_file_ranks AS (
    SELECT hour_ts, domain_code, sum(count_views)::BIGINT AS count_views, page_title,
           rank() OVER (PARTITION BY hour_ts, domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
    FROM unblocked_file_counts GROUP BY hour_ts, domain_code, page_title
),
daily_file_ranks AS (
    SELECT hour_ts::DATE AS view_date, domain_code, sum(count_views)::BIGINT AS count_views,
           page_title,
           rank() OVER (PARTITION BY hour_ts::DATE, domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
    FROM unblocked_file_counts GROUP BY hour_ts::DATE, domain_code, page_title
),
period_hours AS (
    SELECT 'hour' AS grain, hour_ts AS period_start, hour_ts, 1 AS hour_count,
           strftime(hour_ts, 'hourly/format=csv/year=%Y/month=%m/day=%d/hour=%H') AS report_folder
    FROM all_hours
    UNION ALL
    SELECT 'day', hour_ts::DATE::TIMESTAMP, hour_ts, 24,
           strftime(hour_ts, 'daily/format=csv/year=%Y/month=%m/day=%d')
    FROM all_hours
),
domain_parts AS (
    SELECT domain_code, string_split(domain_code, '.') AS pieces, pieces[1] AS language_code,
           if(pieces[2] = 'm', 'mobile', 'desktop') AS platform,
           pieces[if(platform = 'mobile', 3, 2):] AS rest,
           if(len(rest) = 0, 'main', array_to_string(rest, '.')) AS site
    FROM (SELECT DISTINCT domain_code FROM view_counts WHERE domain_code IS NOT NULL)
),
-- Lower case, with the usual letters whose full case folding differs from it.
folded_titles AS (
    SELECT page_title,
           (coalesce(try(url_decode(page_title)), page_title))
               .nfc_normalize().replace('İ', 'i' || chr(775)).lower()
               .replace('ß', 'ss').replace('ς', 'σ').nfc_normalize()
               .replace(' ', '_').trim('_') AS folded_title
    FROM (SELECT page_title FROM view_counts UNION SELECT page_title FROM blocklist)
)
