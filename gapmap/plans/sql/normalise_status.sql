-- Reference result of the normalise_status job, in DuckDB SQL over the raw tables.
SELECT row_id, item_status AS raw, s AS status, coalesce(s IN ('CANCELLED_BY_DRIVER', 'CANCELLED_BY_PASSENGER', 'NO_DRIVER_AVAILABLE', 'NO_TAKER'), false) AS is_unmet
FROM (SELECT row_id, item_status, CASE WHEN item_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(item_status, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS s FROM demand_export)
