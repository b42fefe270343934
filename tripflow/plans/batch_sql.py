"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over the input tables (registered as
views named ``trip_records``, ``zone_lookup``, ``bucket_objects``,
``lookup_requests``), what the job of the same name returns.  The tests run
both and compare rows.  Floats in the trip key use ``printf('%.6g')``,
which renders them as C does.
"""

from __future__ import annotations

TRIP_UNIQUE_IDS_SQL = r"""
SELECT file_name, hash_input, md5(hash_input) AS unique_id FROM (
  SELECT file_name,
         coalesce(vendorid::VARCHAR, 'no_vendorid') || coalesce(passenger_count::VARCHAR, 'no_vendorid')
         || tpep_pickup_datetime || tpep_dropoff_datetime || pulocationid::VARCHAR
         || dolocationid::VARCHAR || printf('%.6g', trip_distance) || printf('%.6g', total_amount) AS hash_input
  FROM trip_records)
"""

LANDING_MEAN_PASSENGERS_SQL = r"""
SELECT count(*)::BIGINT AS rows, count(passenger_count)::BIGINT AS counted,
       avg(passenger_count)::DOUBLE AS mean_passengers,
       CASE WHEN count(passenger_count) > 0 THEN
         (sign(sum(passenger_count)) * ((2 * abs(sum(passenger_count)::BIGINT) + count(passenger_count))
           // (2 * count(passenger_count))))::BIGINT END AS fill
FROM trip_records
"""

LANDED_FILES_SQL = "SELECT file_name, count(*)::BIGINT AS rows FROM trip_records GROUP BY file_name"

OUT_OF_MONTH_TRIPS_SQL = r"""
WITH t AS (
  SELECT file_name, tpep_pickup_datetime::TIMESTAMP::DATE AS pickup,
         strptime(regexp_extract(file_name, '(\d{4}-\d{2})\.csv$', 1), '%Y-%m')::DATE AS fm,
         tpep_pickup_datetime IS NULL AS no_pickup
  FROM trip_records),
r AS (
  SELECT file_name,
         CASE WHEN no_pickup THEN 'null_pickup' WHEN pickup < fm THEN 'earlier'
              WHEN pickup >= fm + INTERVAL 1 MONTH THEN 'later' END AS reason,
         abs((year(pickup) * 12 + month(pickup)) - (year(fm) * 12 + month(fm))) AS off
  FROM t)
SELECT file_name, reason, count(*)::BIGINT AS n_rows, max(off)::BIGINT AS months_off
FROM r WHERE reason IS NOT NULL GROUP BY file_name, reason
"""

UNMATCHED_LOCATIONS_SQL = r"""
WITH used AS (
  SELECT 'pickup' AS role, pulocationid AS location_id FROM trip_records
  UNION ALL SELECT 'dropoff', dolocationid FROM trip_records)
SELECT role, location_id, count(*)::BIGINT AS n_trips FROM used
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM zone_lookup)
GROUP BY role, location_id
"""

REPEATED_TRIP_IDS_SQL = r"""
WITH k AS (""" + TRIP_UNIQUE_IDS_SQL.replace(
    "SELECT file_name, hash_input, md5(hash_input) AS unique_id FROM (",
    "SELECT *, md5(hash_input) AS unique_id FROM (").replace(
    "  SELECT file_name,\n", "  SELECT *,\n") + r""")
SELECT unique_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT (vendorid, passenger_count, tpep_pickup_datetime, tpep_dropoff_datetime,
                       pulocationid, dolocationid, trip_distance, total_amount))::BIGINT AS n_variants,
       count(DISTINCT file_name)::BIGINT AS n_files
FROM k WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING count(*) >= 2
"""

LIST_TRIP_FILES_SQL = r"""
SELECT object_key, position::INTEGER AS position, position > n - 5 AS in_window FROM (
  SELECT object_key, row_number() OVER (ORDER BY object_key COLLATE "C") AS position,
         count(*) OVER () AS n
  FROM bucket_objects
  WHERE object_key LIKE '%.csv' AND contains(object_key, 'yellow') AND contains(object_key, '2019'))
"""

FILE_MONTH_FROM_KEY_SQL = r"""
SELECT object_key,
       CASE WHEN regexp_matches(object_key, '(\d{4})-(0[1-9]|1[0-2])\.csv$')
            THEN strptime(regexp_extract(object_key, '(\d{4}-\d{2})\.csv$', 1), '%Y-%m')::DATE END AS file_month
FROM bucket_objects
"""

LOOKUP_DEMAND_SQL = r"""
SELECT table_name, pickup, month, count(*)::BIGINT AS n_requests,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM (SELECT DISTINCT * FROM lookup_requests)
GROUP BY table_name, pickup, month
"""

ZONE_DIMENSION_ISSUES_SQL = r"""
WITH per_id AS (SELECT locationid, count(*)::BIGINT AS n FROM zone_lookup GROUP BY locationid),
shared AS (
  SELECT DISTINCT a.locationid FROM zone_lookup a JOIN zone_lookup b
    ON a.zone = b.zone AND a.locationid <> b.locationid),
tokens AS (SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
    '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS tok)
SELECT 'repeated_id' AS issue, locationid, n AS n_rows FROM per_id WHERE n > 1
UNION ALL SELECT 'shared_name', p.locationid, p.n FROM per_id p JOIN shared s USING (locationid)
UNION ALL SELECT 'null_zone', locationid, count(*) FROM zone_lookup WHERE zone IS NULL GROUP BY locationid
UNION ALL SELECT 'null_borough', locationid, count(*) FROM zone_lookup WHERE borough IS NULL GROUP BY locationid
UNION ALL SELECT 'null_service_zone', locationid, count(*) FROM zone_lookup WHERE service_zone IS NULL GROUP BY locationid
UNION ALL SELECT 'token_text', locationid, count(*) FROM zone_lookup
  WHERE zone IN (SELECT tok FROM tokens) OR borough IN (SELECT tok FROM tokens)
     OR service_zone IN (SELECT tok FROM tokens)
  GROUP BY locationid
"""
