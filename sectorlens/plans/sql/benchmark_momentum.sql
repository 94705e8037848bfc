-- Equal-weight mean of sector momentum per market date and its rolling z-score.
WITH z AS ({daily_zscores}),
b AS (SELECT universe_id, trade_date, avg(mom_pct) AS bench_pct FROM z GROUP BY ALL)
SELECT universe_id, trade_date, bench_pct,
  (bench_pct - avg(bench_pct) OVER w) / (stddev_samp(bench_pct) OVER w + 1e-10) AS bench_z
FROM b
WINDOW w AS (PARTITION BY universe_id ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
