-- Dispersion, spikes and weekdays under stress of each Saturday-to-Friday week.
WITH d AS (
  SELECT *, (trade_date + ((5 - isodow(trade_date) + 7) % 7)::INTEGER)::DATE AS week_end FROM ({dispersion_timeseries})
),
w AS (
  SELECT universe_id, factor, week_end, arg_max(z_std, trade_date) AS last_std, max(z_std_z) AS max_std_z,
    count(*) FILTER (WHERE z_std_z > 1.65) AS n_spikes
  FROM d GROUP BY ALL HAVING count(z_std) > 0
),
i AS ({stress_intervals})
SELECT w.*, (SELECT count(*) FROM range(0, 5) r(k), i WHERE i.universe_id = w.universe_id AND i.factor = w.factor
             AND w.week_end - k::INTEGER BETWEEN i.start_date AND i.end_date) AS n_stress_days
FROM w
