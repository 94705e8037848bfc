-- Stored valuations with the greatest batch per index and date, and the number of stored copies.
SELECT universe_id, index_name, trade_date, arg_max_null(pbr, batch_id) AS pbr, max(batch_id) AS batch_id,
  arg_max(loaded_at, batch_id) AS loaded_at, count(*)::BIGINT AS n_copies
FROM pbr_history GROUP BY ALL
