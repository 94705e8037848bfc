-- For markets stopped by an expired session: committed end and the date the rerun restarts from.
WITH c AS ({classify_responses}),
r AS (SELECT c.*, p.fetched_at FROM c JOIN pbr_responses p USING (response_id)),
stops AS (
  SELECT universe_id, max(fetched_at) AS stop_at, arg_max_null(trade_date, fetched_at) AS stop_date
  FROM r WHERE outcome = 'expired' GROUP BY 1
),
okb AS (
  SELECT r.universe_id, max(r.trade_date) AS ok_end FROM r JOIN stops USING (universe_id)
  WHERE r.outcome = 'ok' AND r.fetched_at < stops.stop_at GROUP BY 1
),
st AS (SELECT universe_id, max(trade_date) AS stored_end FROM pbr_history GROUP BY 1)
SELECT s.universe_id, s.stop_at, s.stop_date, greatest(st.stored_end, okb.ok_end) AS committed_end,
  coalesce(greatest(st.stored_end, okb.ok_end) - 30, DATE '2010-01-01') AS restart_from,
  EXISTS (SELECT 1 FROM r WHERE r.universe_id = s.universe_id AND r.fetched_at > s.stop_at) AS resumed
FROM stops s LEFT JOIN st USING (universe_id) LEFT JOIN okb USING (universe_id)
