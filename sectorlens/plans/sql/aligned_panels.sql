-- Dense aligned grid of each market's valuation and ETF close panels.
WITH ws AS (SELECT '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS c),
cur_v AS (
  SELECT universe_id, index_name AS raw_name, trade_date, arg_max_null(pbr, batch_id) AS pbr
  FROM pbr_history GROUP BY ALL
),
cur_c AS (
  SELECT l.universe_id, l.etf_name AS raw_name, b.trade_date, b.close
  FROM (SELECT ticker, trade_date, arg_max_null(close, loaded_at) AS close FROM etf_bars GROUP BY ALL) b
  JOIN etf_listings l USING (ticker)
),
norm_v AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_name,
      '^' || (SELECT c FROM ws) || '+|' || (SELECT c FROM ws) || '+$', '', 'g'),
      '^KODEX' || (SELECT c FROM ws) || '+', ''), '^KRX' || (SELECT c FROM ws) || '+', ''),
      (SELECT c FROM ws) || '+', '', 'g') AS s0
  FROM cur_v
),
norm_c AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_name,
      '^' || (SELECT c FROM ws) || '+|' || (SELECT c FROM ws) || '+$', '', 'g'),
      '^KODEX' || (SELECT c FROM ws) || '+', ''), '^KRX' || (SELECT c FROM ws) || '+', ''),
      (SELECT c FROM ws) || '+', '', 'g') AS s0
  FROM cur_c
),
v AS (SELECT *, CASE s0 WHEN 'IT' THEN '정보기술' ELSE s0 END AS sector FROM norm_v),
c AS (SELECT *, CASE s0 WHEN 'IT' THEN '정보기술' ELSE s0 END AS sector FROM norm_c),
vs AS (SELECT universe_id, sector FROM v GROUP BY ALL HAVING count(DISTINCT raw_name) = 1),
cs AS (SELECT universe_id, sector FROM c GROUP BY ALL HAVING count(DISTINCT raw_name) = 1),
vn AS (SELECT universe_id, sector FROM v GROUP BY ALL),
cn AS (SELECT universe_id, sector FROM c GROUP BY ALL),
sectors AS (
  SELECT vn.universe_id, vn.sector FROM vn JOIN cn USING (universe_id, sector)
  WHERE (vn.universe_id, vn.sector) IN (SELECT (universe_id, sector) FROM vs)
    AND (vn.universe_id, vn.sector) IN (SELECT (universe_id, sector) FROM cs)
),
dates AS (
  SELECT DISTINCT universe_id, trade_date FROM v
  INTERSECT
  SELECT DISTINCT universe_id, trade_date FROM c
)
SELECT s.universe_id, s.sector, d.trade_date, v.pbr, c.close
FROM sectors s JOIN dates d USING (universe_id)
LEFT JOIN v ON v.universe_id = s.universe_id AND v.sector = s.sector AND v.trade_date = d.trade_date
LEFT JOIN c ON c.universe_id = s.universe_id AND c.sector = s.sector AND c.trade_date = d.trade_date
