-- Reference result of the airport_tag_default job, in DuckDB SQL over the raw tables.
SELECT 'demand_export' AS table_name, row_id, CASE WHEN "Airport_Tag" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace("Airport_Tag", '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS airport_tag FROM demand_export
UNION ALL
SELECT 'demand_export_named' AS table_name, row_id, 'No' AS airport_tag FROM demand_export_named
