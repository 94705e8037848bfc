-- Changes of the market index after days of high dispersion and after the others.
WITH ix AS (
  SELECT m.universe_id, b.trade_date, arg_max_null(b.close, b.loaded_at) AS close
  FROM index_bars b JOIN markets m ON b.ticker = m.index_ticker GROUP BY ALL HAVING close > 0
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY trade_date) AS n FROM ix
), base AS (
  SELECT d.universe_id, d.factor, CASE WHEN d.z_std_z > 1.65 THEN 'stress' ELSE 'calm' END AS regime, i.n, i.close
  FROM (SELECT * FROM ({dispersion_timeseries}) WHERE z_std_z IS NOT NULL) d
  ASOF JOIN numbered i ON d.universe_id = i.universe_id AND d.trade_date >= i.trade_date
), changes AS (
  SELECT b.universe_id, b.factor, h.horizon, b.regime, 100 * ln(l.close / b.close) AS pct
  FROM base b CROSS JOIN (VALUES (1), (5), (21)) h(horizon)
  JOIN numbered l ON l.universe_id = b.universe_id AND l.n = b.n + h.horizon
)
SELECT universe_id, factor, horizon, regime, count(*) AS n, avg(pct) AS mean_pct, median(pct) AS median_pct,
       min(pct) AS worst_pct, avg((pct < 0)::INT) AS fall_share
FROM changes GROUP BY universe_id, factor, horizon, regime
