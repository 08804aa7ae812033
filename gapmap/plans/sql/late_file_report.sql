-- Reference result of the late_file_report job, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT export_file, max(exported_at) AS exported_at, count(*) AS rows FROM (
    SELECT export_file, exported_at FROM demand_export UNION ALL SELECT export_file, exported_at FROM demand_export_named
  ) GROUP BY export_file
),
s AS (
  SELECT *, CASE WHEN regexp_matches(export_file, '_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})(_corr)?\.csv$')
    THEN try_strptime(regexp_extract(export_file, '_([0-9]{8}_[0-9]{2})(_corr)?\.csv$', 1), '%Y%m%d_%H') END AS slot
  FROM f
)
SELECT export_file, CAST(slot AS TIMESTAMP) AS slot, exported_at,
  CAST(floor(epoch_us(exported_at - slot) / 60000000.0) AS BIGINT) AS delay_minutes,
  floor(epoch_us(exported_at - slot) / 60000000.0) > 60 AS is_late, rows
FROM s
