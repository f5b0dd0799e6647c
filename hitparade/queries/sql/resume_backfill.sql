SELECT * FROM hourly_file_ranks
WHERE domain_rank <= 25
  AND strftime(hour_ts, 'hourly/format=csv/year=%Y/month=%m/day=%d/hour=%H/_SUCCESS')
      NOT IN (SELECT object_path FROM report_objects)
