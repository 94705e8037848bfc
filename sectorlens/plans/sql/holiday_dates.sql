-- Market-dates answered as closed, and whether a usable response exists for them too.
WITH c AS ({classify_responses}),
h AS (
  SELECT universe_id, try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date
  FROM pbr_responses
  WHERE status = 200 AND json_valid(body) AND (
    json_type(body, '$.output') IS DISTINCT FROM 'ARRAY' AND (json_type(body, '$.output') IS NULL OR json_type(body, '$.output') = 'NULL')
    OR (json_type(body, '$.output') = 'ARRAY' AND (json_array_length(body, '$.output') = 0 OR
        list_bool_and(list_transform(json_extract(body, '$.output[*]'), lambda x: coalesce(json_exists(x, '$.WT_STKPRC_NETASST_RTO')
          AND replace(json_extract_string(x, '$.WT_STKPRC_NETASST_RTO'), ',', '') IN ('-', '', '0'), false))))))
)
SELECT universe_id, trade_date, count(*)::BIGINT AS n_answers,
  EXISTS (SELECT 1 FROM c WHERE c.universe_id = h.universe_id AND c.trade_date = h.trade_date AND c.outcome = 'ok') AS also_usable
FROM h WHERE trade_date IS NOT NULL GROUP BY universe_id, trade_date
