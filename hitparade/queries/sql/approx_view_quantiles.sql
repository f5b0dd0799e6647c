SELECT domain_code, value_count,
       min(count_views) FILTER (place * 1000 >= value_count * 500) AS p50,
       min(count_views) FILTER (place * 1000 >= value_count * 900) AS p90,
       min(count_views) FILTER (place * 1000 >= value_count * 990) AS p99,
       min(count_views) FILTER (place * 1000 >= value_count * 999) AS p999
FROM (
    SELECT *, row_number() OVER (PARTITION BY domain_code ORDER BY count_views) AS place,
           count(*) OVER (PARTITION BY domain_code) AS value_count
    FROM unblocked WHERE count_views IS NOT NULL
)
GROUP BY domain_code, value_count
