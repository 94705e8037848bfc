-- Last aligned date of each month within each market's trailing year.
WITH d AS (SELECT DISTINCT universe_id, trade_date FROM ({aligned_panels})),
k AS (
  SELECT d.* FROM d JOIN (SELECT universe_id, max(trade_date) AS mx FROM d GROUP BY ALL) m USING (universe_id)
  WHERE d.trade_date >= (m.mx - INTERVAL 1 YEAR)::DATE
)
SELECT universe_id, strftime(trade_date, '%Y-%m') AS month, max(trade_date) AS month_end,
       count(*)::BIGINT AS n_dates
FROM k GROUP BY ALL
