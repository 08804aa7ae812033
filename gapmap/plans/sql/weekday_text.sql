-- Reference result of the weekday_text job, in DuckDB SQL over the raw tables.
SELECT row_id, dayofweek AS raw,
  upper(left(s, 1)) || lower(substr(s, 2)) AS day_name
FROM (SELECT row_id, dayofweek, CASE WHEN dayofweek IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(dayofweek, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS s FROM demand_export_named)
