-- Reference result of the status_lookup job, in DuckDB SQL over the raw tables.
SELECT status, count(*) AS rows,
  CASE status WHEN 'CANCELLED_BY_DRIVER' THEN 'Cancelled By Driver' WHEN 'CANCELLED_BY_PASSENGER' THEN 'Cancelled By Pax' WHEN 'NO_DRIVER_AVAILABLE' THEN 'No Driver' WHEN 'NO_TAKER' THEN 'No Taker' END AS short_label,
  CASE status WHEN 'CANCELLED_BY_DRIVER' THEN 'Cancelled by Driver' WHEN 'CANCELLED_BY_PASSENGER' THEN 'Cancelled by Pax' WHEN 'NO_DRIVER_AVAILABLE' THEN 'No Driver Available' WHEN 'NO_TAKER' THEN 'No Taker' ELSE status END AS long_label,
  CASE status WHEN 'CANCELLED_BY_DRIVER' THEN '#EF4444' WHEN 'CANCELLED_BY_PASSENGER' THEN '#F97316' WHEN 'NO_DRIVER_AVAILABLE' THEN '#F59E0B' WHEN 'NO_TAKER' THEN '#3B82F6' END AS color
FROM (SELECT CASE WHEN item_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(item_status, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS status FROM demand_export) WHERE status IS NOT NULL GROUP BY status
