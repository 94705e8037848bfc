-- Date range, date count and sorted raw sector names of each market's valuation and price panels.
SELECT universe_id, 'valuation' AS panel, min(trade_date) AS first_date, max(trade_date) AS last_date,
  count(DISTINCT trade_date)::BIGINT AS n_dates, count(DISTINCT index_name)::INTEGER AS n_sectors,
  list_sort(list(DISTINCT index_name)) AS sectors
FROM pbr_history GROUP BY universe_id
UNION ALL
SELECT l.universe_id, 'price', min(b.trade_date), max(b.trade_date), count(DISTINCT b.trade_date)::BIGINT,
  count(DISTINCT l.etf_name)::INTEGER, list_sort(list(DISTINCT l.etf_name))
FROM etf_bars b JOIN etf_listings l USING (ticker) GROUP BY l.universe_id
