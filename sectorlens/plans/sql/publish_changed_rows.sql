-- Rows the valuation refresh adds or removes compared with the stored panel conformed alone.
WITH after AS ({refresh_valuations}),
stored AS (SELECT universe_id, index_name, trade_date, arg_max_null(pbr, batch_id) AS pbr FROM pbr_history GROUP BY ALL),
before AS (
  SELECT d.universe_id, n.index_name, d.trade_date, s.pbr
  FROM (SELECT DISTINCT universe_id, trade_date FROM stored) d
  JOIN (SELECT DISTINCT universe_id, index_name FROM index_watchlist) n USING (universe_id)
  LEFT JOIN stored s USING (universe_id, index_name, trade_date)
)
SELECT 'added' AS side, * FROM (SELECT universe_id, index_name, trade_date, pbr FROM after
                                EXCEPT SELECT universe_id, index_name, trade_date, pbr FROM before)
UNION ALL
SELECT 'removed' AS side, * FROM (SELECT universe_id, index_name, trade_date, pbr FROM before
                                  EXCEPT SELECT universe_id, index_name, trade_date, pbr FROM after)
