-- Count, mean, sample std, extremes and interpolated quartiles of every model series.
WITH s AS ({model_input_series})
SELECT universe_id, factor, variant, count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM s GROUP BY ALL
