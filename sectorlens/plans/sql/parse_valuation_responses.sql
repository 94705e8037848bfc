-- One PBR row per usable response and watched index found in it; the last record wins.
WITH c AS ({classify_responses}),
ok AS (
  SELECT p.response_id, p.universe_id, c.trade_date, json_extract(p.body, '$.output[*]') AS recs
  FROM pbr_responses p JOIN c USING (response_id) WHERE c.outcome = 'ok'
),
u AS (SELECT response_id, universe_id, trade_date, unnest(recs) AS rec, generate_subscripts(recs, 1) AS i FROM ok),
n AS (
  SELECT u.*, json_extract_string(rec, '$.IDX_NM') AS index_name FROM u
),
last AS (
  SELECT response_id, universe_id, trade_date, n.index_name, arg_max(rec, i) AS rec
  FROM n JOIN (SELECT DISTINCT universe_id, index_name FROM index_watchlist) w USING (universe_id, index_name)
  GROUP BY ALL
),
t AS (
  SELECT *, regexp_replace(replace(json_extract_string(rec, '$.WT_STKPRC_NETASST_RTO'), ',', ''), '^\s+|\s+$', '', 'g') AS txt
  FROM last
)
SELECT response_id, universe_id, trade_date, index_name,
  CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') AND txt NOT IN ('-', '', '0') THEN txt::DOUBLE END AS pbr
FROM t
