-- Valuations far from the median of the five values before and the five after.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY universe_id, index_name ORDER BY trade_date) AS n
  FROM ({refresh_valuations}) WHERE pbr IS NOT NULL
), judged AS (
  SELECT a.universe_id, a.index_name, a.trade_date, a.pbr, median(b.pbr) AS typical
  FROM numbered a JOIN numbered b
    ON a.universe_id = b.universe_id AND a.index_name = b.index_name AND b.n BETWEEN a.n - 5 AND a.n + 5 AND b.n <> a.n
  GROUP BY ALL
)
SELECT * FROM judged WHERE typical > 0 AND (pbr >= 5 * typical OR pbr <= typical / 5)
