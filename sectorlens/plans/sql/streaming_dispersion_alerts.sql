-- Dispersion z-scores above 1.65 with the 21st business day after each trigger.
WITH d AS ({dispersion_timeseries}),
t AS (
  SELECT universe_id, factor, trade_date, z_std_z,
    CASE WHEN isodow(trade_date) = 6 THEN trade_date + 2 WHEN isodow(trade_date) = 7 THEN trade_date + 1
         ELSE trade_date END AS b
  FROM d WHERE z_std_z > 1.65
)
SELECT universe_id, factor, trade_date, z_std_z, (b + (21 + 2 * floor(((isodow(b) - 1) + 21) / 5))::INTEGER) AS stress_until
FROM t
