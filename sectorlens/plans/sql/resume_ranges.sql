-- Restart dates of each market's valuation load and each ETF's and index's price load.
WITH lastday AS (SELECT max(trade_date) AS a FROM (SELECT trade_date FROM etf_bars UNION ALL SELECT trade_date FROM index_bars)),
v AS (SELECT m.universe_id, max(h.trade_date) AS last FROM markets m LEFT JOIN pbr_history h USING (universe_id) GROUP BY 1),
e AS (SELECT l.universe_id, l.ticker, max(b.trade_date) AS last FROM etf_listings l LEFT JOIN etf_bars b USING (ticker) GROUP BY 1, 2),
i AS (SELECT m.universe_id, m.index_ticker AS ticker, max(b.trade_date) AS last
      FROM markets m LEFT JOIN index_bars b ON b.ticker = m.index_ticker GROUP BY 1, 2)
SELECT 'valuation' AS source, universe_id, NULL::VARCHAR AS ticker, coalesce(last - 30, DATE '2010-01-01') AS from_date,
  false AS current FROM v
UNION ALL
SELECT 'etf', universe_id, ticker, coalesce(last + 1, DATE '2010-01-01'),
  coalesce(last + 1, DATE '2010-01-01') > (SELECT a FROM lastday) FROM e
UNION ALL
SELECT 'index', universe_id, ticker, coalesce(last + 1, DATE '1990-01-01'),
  coalesce(last + 1, DATE '1990-01-01') > (SELECT a FROM lastday) FROM i
