SELECT domain_code, max(raw_rows) AS raw_rows,
       coalesce(max(cleaned_rows), 0) AS cleaned_rows,
       coalesce(max(total_rows), 0) AS total_rows,
       coalesce(max(ranked_rows), 0) AS ranked_rows,
       coalesce(max(ranked_views), 0)::BIGINT AS ranked_views
FROM (
    SELECT domain_code, count(*) AS raw_rows FROM view_counts GROUP BY ALL
    UNION ALL BY NAME
    SELECT domain_code, count(*) AS cleaned_rows FROM unblocked GROUP BY ALL
    UNION ALL BY NAME
    SELECT domain_code, count(*) AS total_rows,
           count(*) FILTER (domain_rank <= 25) AS ranked_rows,
           sum(count_views) FILTER (domain_rank <= 25) AS ranked_views
    FROM overall_ranks GROUP BY domain_code
)
GROUP BY domain_code
