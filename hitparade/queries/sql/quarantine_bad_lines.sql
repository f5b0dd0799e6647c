SELECT file_path, line_text,
       CASE WHEN hour_ts IS NULL THEN 'stray_file'
            WHEN len(fields) < 4 THEN 'too_few_fields'
            WHEN len(fields) > 4 THEN 'too_many_fields'
            WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'empty_key'
            WHEN numbers[3] IS NULL OR numbers[4] IS NULL THEN 'bad_number'
            WHEN least(numbers[3], numbers[4]) < 0 THEN 'negative_number' END AS reason
FROM dump_lines JOIN line_fields USING (line_text) LEFT JOIN hourly_files USING (file_path)
WHERE reason IS NOT NULL
