-- Autocorrelation of each model series to 60 lags with Bartlett's 95% band.
WITH s AS ({model_input_series}),
m AS (
  SELECT *, value - avg(value) OVER (PARTITION BY universe_id, factor, variant) AS d,
    count(*) OVER (PARTITION BY universe_id, factor, variant) AS n
  FROM s
),
l AS (
  SELECT a.universe_id, a.factor, a.variant, a.pos - b.pos AS lag, sum(a.d * b.d) AS s, any_value(a.n) AS n
  FROM m a JOIN m b ON a.universe_id = b.universe_id AND a.factor = b.factor AND a.variant = b.variant
    AND a.pos - b.pos BETWEEN 0 AND 60
  GROUP BY ALL
),
r AS (
  SELECT l.*, CASE WHEN l.lag = 0 THEN 1.0 WHEN z.s > 0 THEN l.s / z.s END AS acf
  FROM l JOIN (SELECT universe_id, factor, variant, s FROM l WHERE lag = 0) z USING (universe_id, factor, variant)
  WHERE l.lag <= l.n - 1
)
SELECT universe_id, factor, variant, lag::INTEGER AS lag, acf,
  CASE WHEN lag >= 1 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER (
    PARTITION BY universe_id, factor, variant ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
