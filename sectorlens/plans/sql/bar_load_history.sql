WITH landed AS (
  SELECT 'etf' AS panel, ticker, trade_date, loaded_at, coalesce(close::VARCHAR, '-') AS bar
  FROM etf_bars WHERE ticker IN (SELECT ticker FROM etf_listings) AND trade_date >= DATE '2010-01-01'
  UNION ALL
  SELECT 'index', ticker, trade_date, loaded_at,
         concat_ws('|', coalesce(open::VARCHAR, '-'), coalesce(high::VARCHAR, '-'), coalesce(low::VARCHAR, '-'),
                   coalesce(close::VARCHAR, '-'), coalesce(volume::VARCHAR, '-'))
  FROM index_bars WHERE trade_date >= DATE '1990-01-01'
), loads AS (
  SELECT panel, ticker, trade_date, loaded_at::DATE AS load_date, arg_max(bar, loaded_at) AS bar
  FROM landed GROUP BY ALL
), compared AS (
  SELECT *, lag(bar) OVER (PARTITION BY panel, ticker, trade_date ORDER BY load_date) AS held,
         max(trade_date) OVER (PARTITION BY panel, ticker ORDER BY load_date
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS reached
  FROM loads
)
SELECT panel, load_date, count(*) AS n_bars, count(*) FILTER (held IS NULL) AS n_new,
       count(*) FILTER (held <> bar) AS n_revised, count(*) FILTER (held = bar) AS n_same,
       count(*) FILTER (held IS NULL AND trade_date < reached) AS n_late
FROM compared GROUP BY panel, load_date
