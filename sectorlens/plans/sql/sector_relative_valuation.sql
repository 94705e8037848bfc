-- Sector z-scores minus the cross-sector mean of the same market and date.
WITH z AS ({daily_zscores})
SELECT universe_id, sector, trade_date, pbr_z, pbr_z - avg(pbr_z) OVER w AS rel_pbr_z,
  mom_z, mom_z - avg(mom_z) OVER w AS rel_mom_z
FROM z WINDOW w AS (PARTITION BY universe_id, trade_date)
