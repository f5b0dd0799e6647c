SELECT view_date, (3 - bit_count(grouping(language_code, site, platform)))::INT AS detail_level,
       language_code, site, platform,
       coalesce(sum(count_views), 0)::BIGINT AS total_views,
       coalesce(sum(total_response_size), 0)::BIGINT AS total_bytes,
       count(DISTINCT (domain_code, page_title)) FILTER (page_title IS NOT NULL) AS page_count
FROM (SELECT *, hour_ts::DATE AS view_date FROM view_counts) JOIN domain_parts USING (domain_code)
GROUP BY view_date, ROLLUP (language_code, site, platform)
