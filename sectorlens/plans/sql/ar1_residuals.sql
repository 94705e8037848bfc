-- Least-squares AR(1) residuals of each model series with their mean and spread.
WITH s AS ({model_input_series}),
p AS (SELECT *, lag(value) OVER (PARTITION BY universe_id, factor, variant ORDER BY pos) AS prev FROM s),
f AS (
  SELECT universe_id, factor, variant, regr_intercept(value, prev) AS const, regr_slope(value, prev) AS phi
  FROM p WHERE prev IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
),
r AS (
  SELECT p.universe_id, p.factor, p.variant, p.trade_date, p.value - f.const - f.phi * p.prev AS resid, f.const, f.phi
  FROM p JOIN f USING (universe_id, factor, variant) WHERE p.prev IS NOT NULL AND f.phi IS NOT NULL
)
SELECT universe_id, factor, variant, trade_date, resid, resid * resid AS resid_sq, const, phi,
  avg(resid) OVER w AS resid_mean, stddev_samp(resid) OVER w AS resid_std
FROM r WINDOW w AS (PARTITION BY universe_id, factor, variant)
