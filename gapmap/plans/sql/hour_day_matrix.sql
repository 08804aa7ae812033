-- Reference result of the hour_day_matrix job, in DuckDB SQL over the raw tables.
WITH typed AS (
  SELECT row_id, export_file, exported_at, "Location" AS raw_location, item_status AS raw_status,
    CASE WHEN regexp_full_match(loc, '([0-9]+\.[0-9]+)(10[01]\.[0-9]+)') THEN CAST(regexp_extract(loc, '^([0-9]+\.[0-9]+)(10[01]\.[0-9]+)$', 1) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(loc, '([0-9]+\.[0-9]+)(10[01]\.[0-9]+)') THEN CAST(regexp_extract(loc, '^([0-9]+\.[0-9]+)(10[01]\.[0-9]+)$', 2) AS DOUBLE) END AS lng,
    coalesce(TRY_CAST(trunc(tb_num) AS BIGINT), 1) AS total_bookings,
    coalesce(TRY_CAST(trunc(hr_num) AS BIGINT), 0) AS booking_hour,
    CASE WHEN dow_num IS NULL THEN NULL WHEN dow_num >= 1 AND dow_num < 8 THEN list_extract(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], CAST(trunc(dow_num) AS INTEGER)) ELSE 'Monday' END AS day_name,
    status, airport_tag
  FROM (
    SELECT *, CASE WHEN regexp_full_match(tb, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tb AS DOUBLE)) THEN TRY_CAST(tb AS DOUBLE) END AS tb_num, CASE WHEN regexp_full_match(hr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(hr AS DOUBLE)) THEN TRY_CAST(hr AS DOUBLE) END AS hr_num, CASE WHEN regexp_full_match(dow, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(dow AS DOUBLE)) THEN TRY_CAST(dow AS DOUBLE) END AS dow_num
    FROM (
      SELECT row_id, export_file, exported_at, "Location", item_status,
        CASE WHEN "Location" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace("Location", '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS loc, CASE WHEN "TotalBookings" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace("TotalBookings", '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS tb, CASE WHEN bookinghour IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(bookinghour, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS hr,
        CASE WHEN dayofweek IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(dayofweek, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS dow, CASE WHEN item_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace(item_status, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS status, CASE WHEN "Airport_Tag" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE regexp_replace("Airport_Tag", '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') END AS airport_tag
      FROM demand_export
    )
  )
),
cleaned AS (SELECT * FROM typed WHERE lat IS NOT NULL AND lng IS NOT NULL AND status IN ('CANCELLED_BY_DRIVER', 'CANCELLED_BY_PASSENGER', 'NO_DRIVER_AVAILABLE', 'NO_TAKER')),
filtered AS (SELECT * FROM cleaned WHERE day_name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday') AND booking_hour BETWEEN 0 AND 23),
days AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_name, unnest(range(7)) AS day_order)
SELECT d.day_name,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 0), 0) AS BIGINT) AS h00,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 1), 0) AS BIGINT) AS h01,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 2), 0) AS BIGINT) AS h02,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 3), 0) AS BIGINT) AS h03,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 4), 0) AS BIGINT) AS h04,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 5), 0) AS BIGINT) AS h05,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 6), 0) AS BIGINT) AS h06,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 7), 0) AS BIGINT) AS h07,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 8), 0) AS BIGINT) AS h08,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 9), 0) AS BIGINT) AS h09,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 10), 0) AS BIGINT) AS h10,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 11), 0) AS BIGINT) AS h11,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 12), 0) AS BIGINT) AS h12,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 13), 0) AS BIGINT) AS h13,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 14), 0) AS BIGINT) AS h14,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 15), 0) AS BIGINT) AS h15,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 16), 0) AS BIGINT) AS h16,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 17), 0) AS BIGINT) AS h17,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 18), 0) AS BIGINT) AS h18,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 19), 0) AS BIGINT) AS h19,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 20), 0) AS BIGINT) AS h20,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 21), 0) AS BIGINT) AS h21,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 22), 0) AS BIGINT) AS h22,
  CAST(coalesce(sum(total_bookings) FILTER (WHERE booking_hour = 23), 0) AS BIGINT) AS h23,
  CAST(coalesce(sum(total_bookings), 0) AS BIGINT) AS total
FROM days d LEFT JOIN filtered f ON f.day_name = d.day_name
GROUP BY d.day_name, d.day_order ORDER BY d.day_order
