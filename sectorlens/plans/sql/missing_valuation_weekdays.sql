-- Weekdays within each market's stored range that have no stored valuation row.
WITH d AS (SELECT DISTINCT universe_id, trade_date FROM pbr_history),
r AS (SELECT universe_id, min(trade_date) AS a, max(trade_date) AS b FROM d GROUP BY 1),
days AS (
  SELECT universe_id, g::DATE AS trade_date FROM r, generate_series(a, b, INTERVAL 1 DAY) t(g)
  WHERE isodow(g) <= 5
),
h AS (
  SELECT DISTINCT universe_id, try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date
  FROM pbr_responses
  WHERE status = 200 AND json_valid(body) AND (
    json_type(body, '$.output') IS DISTINCT FROM 'ARRAY' AND (json_type(body, '$.output') IS NULL OR json_type(body, '$.output') = 'NULL')
    OR (json_type(body, '$.output') = 'ARRAY' AND (json_array_length(body, '$.output') = 0 OR
        list_bool_and(list_transform(json_extract(body, '$.output[*]'), lambda x: coalesce(json_exists(x, '$.WT_STKPRC_NETASST_RTO')
          AND replace(json_extract_string(x, '$.WT_STKPRC_NETASST_RTO'), ',', '') IN ('-', '', '0'), false))))))
)
SELECT days.universe_id, days.trade_date, h.trade_date IS NOT NULL AS known_holiday
FROM days LEFT JOIN h USING (universe_id, trade_date)
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.universe_id = days.universe_id AND d.trade_date = days.trade_date)
