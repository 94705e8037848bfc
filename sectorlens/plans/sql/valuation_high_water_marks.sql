-- Latest stored valuation date and stored row count per market.
SELECT m.universe_id, max(h.trade_date) AS last_date, count(h.trade_date)::BIGINT AS n_rows
FROM markets m LEFT JOIN pbr_history h USING (universe_id) GROUP BY m.universe_id
