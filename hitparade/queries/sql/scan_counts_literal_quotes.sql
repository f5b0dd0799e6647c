SELECT hour_ts, nullif(fields[1], '') AS domain_code, nullif(fields[2], '') AS page_title,
       numbers[3] AS count_views, numbers[4] AS total_response_size
FROM (
    SELECT hour_ts, string_split(line_text, ' ') AS fields,
           [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL)
            FOR field IN fields] AS numbers
    FROM dump_lines JOIN hourly_files USING (file_path)
    WHERE regexp_matches(line_text, '[^ \t]')
)
