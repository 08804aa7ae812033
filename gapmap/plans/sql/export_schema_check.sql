-- Reference result of the export_schema_check job, in DuckDB SQL over the raw tables.
WITH cols AS (
  SELECT table_name, column_name, ordinal_position FROM information_schema.columns
  WHERE table_name IN ('demand_export', 'demand_export_named')
),
tables AS (SELECT DISTINCT table_name FROM cols),
roles AS (
  SELECT * FROM (VALUES ('Location', true), ('TotalBookings', true), ('bookinghour', true),
                        ('dayofweek', true), ('item_status', true), ('airport_tag', false)) AS r(role, required)
),
matched AS (
  SELECT t.table_name, r.role, r.required,
    CASE WHEN r.required
      THEN (SELECT c.column_name FROM cols c WHERE c.table_name = t.table_name AND c.column_name::BLOB = r.role::BLOB)
      ELSE (SELECT c.column_name FROM cols c WHERE c.table_name = t.table_name AND lower(c.column_name) = 'airport_tag'
            ORDER BY c.ordinal_position LIMIT 1)
    END AS source_column
  FROM tables t, roles r
)
SELECT table_name, role, required, source_column IS NOT NULL AS present, source_column FROM matched
