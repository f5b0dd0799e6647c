SELECT counts.*
FROM view_counts AS counts
LEFT JOIN blocklist AS entry
    ON counts.domain_code = entry.domain_code AND counts.page_title = entry.page_title
WHERE entry.domain_code IS NULL
