-- Yearly log change of each sector's close, and the parts of PBR and book value in it.
WITH a AS (SELECT * FROM ({aligned_panels}) WHERE pbr > 0 AND close > 0),
y AS (SELECT DISTINCT universe_id, sector, year(trade_date)::INTEGER AS year FROM a),
d AS (
  SELECT y.*, (SELECT max(trade_date) FROM a WHERE a.universe_id = y.universe_id AND a.sector = y.sector AND year(a.trade_date) = y.year) AS end_date,
    coalesce((SELECT max(trade_date) FROM a WHERE a.universe_id = y.universe_id AND a.sector = y.sector AND year(a.trade_date) < y.year),
             (SELECT min(trade_date) FROM a WHERE a.universe_id = y.universe_id AND a.sector = y.sector)) AS start_date
  FROM y
)
SELECT d.universe_id, d.sector, d.year, d.start_date, d.end_date, 100 * ln(e.close / s.close) AS price_pct,
  100 * ln(e.pbr / s.pbr) AS rerating_pct, 100 * (ln(e.close / s.close) - ln(e.pbr / s.pbr)) AS book_pct
FROM d
JOIN a s ON s.universe_id = d.universe_id AND s.sector = d.sector AND s.trade_date = d.start_date
JOIN a e ON e.universe_id = d.universe_id AND e.sector = d.sector AND e.trade_date = d.end_date
