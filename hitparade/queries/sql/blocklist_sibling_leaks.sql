SELECT page.domain_code, count_views, page_title, domain_rank,
       count(DISTINCT entry.domain_code) AS blocked_domains,
       bool_or(split_part(entry.domain_code, '.', 1) = split_part(page.domain_code, '.', 1))
           AS same_language
FROM overall_ranks AS page JOIN blocklist AS entry USING (page_title)
WHERE domain_rank <= 25 AND page.domain_code <> entry.domain_code
GROUP BY ALL
