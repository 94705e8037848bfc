-- Latest index close on or before each aligned market date (carried null closes dropped).
WITH d AS (SELECT DISTINCT universe_id, trade_date FROM ({aligned_panels})),
ix AS (
  SELECT m.universe_id, b.trade_date, arg_max_null(b.close, b.loaded_at) AS close
  FROM index_bars b JOIN markets m ON b.ticker = m.index_ticker GROUP BY ALL
),
j AS (
  SELECT d.universe_id, d.trade_date, ix.trade_date AS index_date, ix.close
  FROM d ASOF JOIN ix ON d.universe_id = ix.universe_id AND d.trade_date >= ix.trade_date
)
SELECT * FROM j WHERE close IS NOT NULL
