SELECT domain_code, folded_title, sum(count_views)::BIGINT AS count_views,
       count(DISTINCT page_title) AS spellings,
       rank() OVER (PARTITION BY domain_code
                    ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
FROM (SELECT * FROM view_counts JOIN folded_titles USING (page_title))
ANTI JOIN (SELECT * FROM blocklist JOIN folded_titles USING (page_title))
    USING (domain_code, folded_title)
WHERE domain_code IS NOT NULL
GROUP BY domain_code, folded_title
QUALIFY domain_rank <= 25
