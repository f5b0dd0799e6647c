SELECT * FROM daily_ranks
WHERE domain_rank <= 25
  AND view_date IN (SELECT hour_ts::DATE FROM delivered_hours GROUP BY 1 HAVING count(*) = 24)
