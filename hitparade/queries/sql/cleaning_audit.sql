SELECT (SELECT count(*) FROM view_counts) AS raw_rows,
       (SELECT count(*) FROM blocklist) AS blocklist_rows,
       (SELECT count(*) FROM unblocked) AS cleaned_rows,
       (SELECT count(DISTINCT domain_code) FROM view_counts) AS raw_domains,
       (SELECT count(DISTINCT domain_code) FROM unblocked) AS cleaned_domains
