-- Weekday requests of the next valuation load per market, from its resume date to the as-of date.
WITH lastday AS (SELECT max(trade_date) AS a FROM (SELECT trade_date FROM etf_bars UNION ALL SELECT trade_date FROM index_bars)),
t AS (SELECT (a - CASE isodow(a) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END)::DATE AS to_d FROM lastday),
r AS (SELECT m.universe_id, coalesce(max(h.trade_date) - 30, DATE '2010-01-01') AS f
      FROM markets m LEFT JOIN pbr_history h USING (universe_id) GROUP BY 1),
days AS (
  SELECT r.universe_id, g::DATE AS trade_date FROM r, t, generate_series(r.f::TIMESTAMP, t.to_d::TIMESTAMP, INTERVAL 1 DAY) s(g)
  WHERE isodow(g) <= 5
)
SELECT universe_id, trade_date, strftime(trade_date, '%Y%m%d') AS request_day,
  EXISTS (SELECT 1 FROM pbr_history h WHERE h.universe_id = days.universe_id AND h.trade_date = days.trade_date) AS already_stored
FROM days
