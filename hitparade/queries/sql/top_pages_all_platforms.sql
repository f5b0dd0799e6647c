SELECT *, desktop_views + mobile_views AS count_views,
       rank() OVER (PARTITION BY language_code, site
                    ORDER BY desktop_views + mobile_views DESC)::INT AS site_rank
FROM (
    SELECT language_code, site, page_title,
           coalesce(sum(count_views) FILTER (platform = 'desktop'), 0)::BIGINT AS desktop_views,
           coalesce(sum(count_views) FILTER (platform = 'mobile'), 0)::BIGINT AS mobile_views
    FROM unblocked JOIN domain_parts USING (domain_code)
    GROUP BY language_code, site, page_title
)
QUALIFY site_rank <= 25
