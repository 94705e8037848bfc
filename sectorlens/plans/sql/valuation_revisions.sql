-- Indices and dates stored by more than one load batch: first and current value and their spread.
SELECT universe_id, index_name, trade_date, count(DISTINCT batch_id)::BIGINT AS n_batches,
  arg_min_null(pbr, batch_id) AS first_pbr, arg_max_null(pbr, batch_id) AS current_pbr,
  max(pbr) - min(pbr) AS value_range,
  arg_min_null(pbr, batch_id) IS DISTINCT FROM arg_max_null(pbr, batch_id) AS revised
FROM pbr_history GROUP BY ALL HAVING count(DISTINCT batch_id) > 1
