-- Current valuations of each market's five latest dates, rank 1 = latest.
WITH cur AS ({current_valuations}),
d AS (SELECT DISTINCT universe_id, trade_date FROM cur),
r AS (SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY trade_date DESC)::INTEGER AS date_rank FROM d)
SELECT universe_id, index_name, trade_date, date_rank, pbr FROM cur JOIN r USING (universe_id, trade_date)
WHERE date_rank <= 5
