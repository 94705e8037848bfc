-- Monthly returns of the most and least favoured third of each market's sectors.
WITH grid AS MATERIALIZED ({aligned_panels}), scores AS MATERIALIZED ({daily_zscores}), periods AS (
  SELECT universe_id, max(trade_date) AS month_end,
         lead(max(trade_date)) OVER (PARTITION BY universe_id ORDER BY max(trade_date)) AS exit_date
  FROM grid GROUP BY universe_id, date_trunc('month', trade_date)
), scored AS (
  SELECT universe_id, sector, trade_date, 'pbr' AS factor, round(pbr_z, 6) AS score FROM scores WHERE pbr_z IS NOT NULL
  UNION ALL
  SELECT universe_id, sector, trade_date, 'mom', -round(mom_z, 6) FROM scores WHERE mom_z IS NOT NULL
), entries AS (
  SELECT s.universe_id, s.factor, s.sector, s.score, p.month_end, p.exit_date, g.close
  FROM periods p JOIN scored s ON s.universe_id = p.universe_id AND s.trade_date = p.month_end
  JOIN grid g ON g.universe_id = s.universe_id AND g.sector = s.sector AND g.trade_date = s.trade_date
  WHERE p.exit_date IS NOT NULL AND g.close > 0
), returns AS (
  SELECT e.*, 100 * (x.close - e.close) / e.close AS pct
  FROM entries e ASOF JOIN (SELECT * FROM grid WHERE close > 0) x
    ON x.universe_id = e.universe_id AND x.sector = e.sector AND e.exit_date >= x.trade_date
), ranked AS (
  SELECT *, count(*) OVER g AS n_sectors, count(*) OVER g // 3 AS n_held,
         row_number() OVER (PARTITION BY universe_id, factor, month_end ORDER BY score, sector) AS place
  FROM returns WINDOW g AS (PARTITION BY universe_id, factor, month_end)
), monthly AS (
  SELECT universe_id, factor, month_end, exit_date, n_sectors, n_held,
         avg(pct) FILTER (place <= n_held) AS top_pct, avg(pct) FILTER (place > n_sectors - n_held) AS bottom_pct, avg(pct) AS all_pct
  FROM ranked WHERE n_held > 0 GROUP BY ALL
)
SELECT *, top_pct - bottom_pct AS spread_pct,
       100 * (product(1 + top_pct / 100) OVER (PARTITION BY universe_id, factor ORDER BY month_end) - 1) AS top_cum_pct
FROM monthly
