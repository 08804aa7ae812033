-- Reference result of the weekday_mode job, in DuckDB SQL over the raw tables.
SELECT 'demand_export' AS table_name, mode, count(*) AS rows,
  count(*) FILTER (WHERE CASE WHEN mode = 'numeric' THEN CASE WHEN num IS NULL THEN NULL WHEN num >= 1 AND num < 8 THEN list_extract(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], CAST(trunc(num) AS INTEGER)) ELSE 'Monday' END ELSE upper(left(s, 1)) || lower(substr(s, 2)) END
                   IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')) AS rows_valid_day
FROM (
  SELECT s, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END AS num,
    CASE WHEN bool_and(s IS NULL OR CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END IS NOT NULL) OVER () IS NOT FALSE THEN 'numeric' ELSE 'text' END AS mode
  FROM (SELECT CASE WHEN dayofweek IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(dayofweek, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS s FROM demand_export)
) GROUP BY mode
UNION ALL
SELECT 'demand_export_named' AS table_name, mode, count(*) AS rows,
  count(*) FILTER (WHERE CASE WHEN mode = 'numeric' THEN CASE WHEN num IS NULL THEN NULL WHEN num >= 1 AND num < 8 THEN list_extract(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], CAST(trunc(num) AS INTEGER)) ELSE 'Monday' END ELSE upper(left(s, 1)) || lower(substr(s, 2)) END
                   IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')) AS rows_valid_day
FROM (
  SELECT s, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END AS num,
    CASE WHEN bool_and(s IS NULL OR CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END IS NOT NULL) OVER () IS NOT FALSE THEN 'numeric' ELSE 'text' END AS mode
  FROM (SELECT CASE WHEN dayofweek IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(dayofweek, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS s FROM demand_export_named)
) GROUP BY mode
