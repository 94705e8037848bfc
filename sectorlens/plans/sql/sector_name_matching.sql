-- Normalised sector names per market: on both panels, valuation side only or price side only.
WITH ws AS (SELECT '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS c),
raw AS (
  SELECT DISTINCT universe_id, index_name AS raw_name, 'v' AS side FROM pbr_history
  UNION ALL
  SELECT DISTINCT l.universe_id, l.etf_name, 'p' FROM etf_listings l WHERE l.ticker IN (SELECT ticker FROM etf_bars)
),
n AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_name,
      '^' || (SELECT c FROM ws) || '+|' || (SELECT c FROM ws) || '+$', '', 'g'),
      '^KODEX' || (SELECT c FROM ws) || '+', ''), '^KRX' || (SELECT c FROM ws) || '+', ''),
      (SELECT c FROM ws) || '+', '', 'g') AS s0
  FROM raw
),
k AS (SELECT *, CASE s0 WHEN 'IT' THEN '정보기술' ELSE s0 END AS sector FROM n)
SELECT universe_id, sector,
  CASE WHEN bool_or(side = 'v') AND bool_or(side = 'p') THEN 'both' WHEN bool_or(side = 'v') THEN 'valuation' ELSE 'price' END AS side,
  list_sort(list(DISTINCT raw_name)) AS raw_names,
  count(DISTINCT raw_name) FILTER (WHERE side = 'v') > 1 OR count(DISTINCT raw_name) FILTER (WHERE side = 'p') > 1 AS collision
FROM k GROUP BY universe_id, sector
