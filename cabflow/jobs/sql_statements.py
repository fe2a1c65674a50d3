"""Plain SQL statements of what several jobs compute, for checking them.

Each constant is a self-contained query over the input tables registered as views
under their own names (``taxi_trips``, ``zone_lookup``, ``zone_shapes``). They are
written in portable SQL (tested with DuckDB) and restate the rules of the Spark
jobs independently of the Spark code: the test suite runs both and compares.
"""

from __future__ import annotations

# The 19 raw trip columns, in file order.
_RAW = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)

# A file's month from its name yellow_tripdata_YYYY-MM.parquet.
_FILE_MONTH = (
    "CAST(strptime(regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) || '-01', '%Y-%m-%d') AS DATE)"
)

# The cleaning rules for a row of file month m.
_VALID = """VendorID BETWEEN 1 AND 2 AND RatecodeID BETWEEN 1 AND 6
  AND tpep_pickup_datetime >= m AND tpep_pickup_datetime < m + INTERVAL 1 MONTH
  AND tpep_dropoff_datetime >= m AND tpep_dropoff_datetime < m + INTERVAL 1 MONTH
  AND passenger_count >= 0 AND trip_distance >= 0 AND fare_amount >= 0 AND extra >= 0
  AND mta_tax >= 0 AND tip_amount >= 0 AND tolls_amount >= 0 AND improvement_surcharge >= 0
  AND total_amount >= 0 AND congestion_surcharge >= 0 AND Airport_fee >= 0"""

_VENDOR = "CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' END"
_RATECODE = (
    "CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' "
    "WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END"
)
_PAYMENT = (
    "CASE WHEN payment_type IS NULL THEN NULL WHEN payment_type NOT BETWEEN 1 AND 6 THEN 'Unknown' "
    "ELSE CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END END"
)
_KEY = (
    "sha256(concat_ws('||', " + _VENDOR + ", strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), "
    "CAST(PULocationID AS VARCHAR), strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), "
    "CAST(DOLocationID AS VARCHAR), CAST(passenger_count AS VARCHAR), "
    "CAST(CAST(total_amount AS FLOAT) AS VARCHAR)))"
)

# Valid raw rows projected to the 20 fact columns plus source_month (= m).
_FACT_PROJECTION = f"""{_KEY} AS trip_key, {_VENDOR} AS vendor,
  tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  CAST(passenger_count AS INTEGER) AS passenger_count, CAST(trip_distance AS FLOAT) AS trip_distance,
  (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS trip_duration,
  PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
  {_RATECODE} AS ratecode, {_PAYMENT} AS payment_type,
  CAST(fare_amount AS FLOAT) AS fare_amount, CAST(extra AS FLOAT) AS extra, CAST(mta_tax AS FLOAT) AS mta_tax,
  CAST(improvement_surcharge AS FLOAT) AS improvement_surcharge, CAST(tip_amount AS FLOAT) AS tip_amount,
  CAST(tolls_amount AS FLOAT) AS tolls_amount, CAST(total_amount AS FLOAT) AS total_amount,
  CAST(congestion_surcharge AS FLOAT) AS congestion_surcharge, CAST(Airport_fee AS FLOAT) AS airport_fee,
  m AS source_month"""

# Clean trips of every file month: rows de-duplicated within their file month.
CLEAN_BACKFILL_SQL = f"""SELECT {_FACT_PROJECTION}
FROM (SELECT DISTINCT {_FILE_MONTH} AS m, {_RAW} FROM taxi_trips) d
WHERE m BETWEEN DATE '2023-10-01' AND DATE '2024-03-01' AND {_VALID}"""

# Clean trips of the January 2024 file.
CLEAN_TRIPS_MONTH_SQL = f"""SELECT {_FACT_PROJECTION}
FROM (SELECT DISTINCT DATE '2024-01-01' AS m, {_RAW} FROM taxi_trips
      WHERE source_file = 'yellow_tripdata_2024-01.parquet') d
WHERE {_VALID}"""

# As above, also dropping raw rows with a NULL field.
CLEAN_TRIPS_DROP_NULLS_SQL = (
    CLEAN_TRIPS_MONTH_SQL
    + "\n  AND "
    + " AND ".join(f"{c.strip()} IS NOT NULL" for c in _RAW.split(","))
)

# Warehouse fact: each delivery cleaned on its own; per trip key, the rows of the
# latest delivery that carried it.
WAREHOUSE_FACT_SQL = f"""SELECT trip_key, vendor, pickup_datetime, dropoff_datetime, passenger_count,
  trip_distance, trip_duration, pickup_location_id, dropoff_location_id, ratecode, payment_type,
  fare_amount, extra, mta_tax, improvement_surcharge, tip_amount, tolls_amount, total_amount,
  congestion_surcharge, airport_fee
FROM (SELECT *, max(landed_at) OVER (PARTITION BY trip_key) AS last_landed
      FROM (SELECT landed_at, {_FACT_PROJECTION}
            FROM (SELECT DISTINCT source_file, landed_at, {_FILE_MONTH} AS m, {_RAW} FROM taxi_trips) d
            WHERE {_VALID}) c) k
WHERE landed_at = last_landed"""

FILTER_VALID_TRIPS_SQL = f"""SELECT * EXCLUDE (m)
FROM (SELECT *, DATE '2024-01-01' AS m FROM taxi_trips WHERE source_file = 'yellow_tripdata_2024-01.parquet') t
WHERE {_VALID}"""

DECODE_TRIP_CODES_SQL = f"""SELECT source_file, landed_at, VendorID, RatecodeID, payment_type,
  {_VENDOR} AS vendor, {_RATECODE} AS ratecode, {_PAYMENT} AS payment_label
FROM taxi_trips"""

TRIP_SURROGATE_KEY_SQL = f"""SELECT source_file, landed_at, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  PULocationID, DOLocationID, passenger_count, total_amount, {_KEY} AS trip_key
FROM (SELECT *, {_FILE_MONTH} AS m FROM taxi_trips) t
WHERE {_VALID}"""

_DIM = """WITH z AS (SELECT DISTINCT LocationID, Borough, Zone, service_zone FROM zone_lookup
           WHERE LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL AND service_zone IS NOT NULL),
dim AS (SELECT CAST(z.LocationID AS INTEGER) AS location_id, z.Borough AS borough, z.Zone AS zone
        FROM z JOIN (SELECT DISTINCT LocationID, borough, zone, Shape_Leng, Shape_Area, geometry FROM zone_shapes) g
        ON z.LocationID = g.LocationID AND z.Borough = g.borough AND z.Zone = g.zone)"""

PAYMENT_COUNT_PER_TYPE_SQL = f"""SELECT payment_type, count(*) AS count FROM ({WAREHOUSE_FACT_SQL}) f GROUP BY payment_type"""

TOTAL_REVENUE_PER_DAY_SQL = f"""SELECT dayname(pickup_datetime) AS day,
  round_even(sum(CAST(total_amount AS DOUBLE)), 2) AS total_revenue
FROM ({WAREHOUSE_FACT_SQL}) f GROUP BY 1"""

TOTAL_TIPS_PER_2_HOURS_SQL = f"""SELECT CAST(b * 2 AS VARCHAR) || ' - ' || CAST(b * 2 + 2 AS VARCHAR) AS time_range,
  count(*) AS count
FROM (SELECT CAST(floor(hour(pickup_datetime) / 2) AS INTEGER) AS b FROM ({WAREHOUSE_FACT_SQL}) f
      WHERE tip_amount > 0) t
GROUP BY b"""

TOTAL_TRIP_PER_DAY_AND_HOUR_SQL = f"""SELECT dayname(pickup_datetime) AS day, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
  count(*) AS trip_count
FROM ({WAREHOUSE_FACT_SQL}) f GROUP BY 1, 2"""

PICKUP_ZONE_COUNT_SQL = f"""{_DIM}
SELECT dim.zone, count(*) AS count
FROM ({WAREHOUSE_FACT_SQL}) f JOIN dim ON f.pickup_location_id = dim.location_id
GROUP BY dim.zone"""

CLEAN_ZONE_LOOKUP_SQL = """SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone
FROM (SELECT DISTINCT LocationID, Borough, Zone, service_zone FROM zone_lookup) z
WHERE LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL AND service_zone IS NOT NULL"""

TRIP_STAGE_COUNTS_SQL = f"""WITH g AS (
  SELECT {_FILE_MONTH} AS m, {_RAW}, count(*) AS copies FROM taxi_trips GROUP BY ALL)
SELECT m AS source_month, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS deduped_rows,
  count(*) FILTER (WHERE {" AND ".join(f"{c.strip()} IS NOT NULL" for c in _RAW.split(","))}) AS no_null_rows,
  count(*) FILTER (WHERE {_VALID}) AS valid_rows,
  count(*) FILTER (WHERE {_VALID}) AS clean_rows
FROM g GROUP BY m"""

REVENUE_BY_MONTH_AND_ZONE_SQL = f"""SELECT source_month, pickup_location_id, count(*) AS trips,
  round_even(sum(CAST(total_amount AS DOUBLE)), 2) AS revenue,
  round_even(sum(CAST(tip_amount AS DOUBLE)), 2) AS tips,
  avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM ({CLEAN_BACKFILL_SQL}) c GROUP BY 1, 2"""

DAILY_TRIP_COUNTS_SQL = f"""SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  CAST(sum(passenger_count) AS BIGINT) AS passengers, round_even(sum(CAST(total_amount AS DOUBLE)), 2) AS revenue
FROM ({CLEAN_BACKFILL_SQL}) c GROUP BY 1"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""SELECT source_month, vendor, count(*) AS trips,
  round_even(sum(CAST(total_amount AS DOUBLE)), 2) AS revenue, avg(trip_duration) AS avg_duration,
  avg(CASE WHEN payment_type = 'Cash' THEN 1.0 ELSE 0.0 END) AS cash_share
FROM ({CLEAN_BACKFILL_SQL}) c GROUP BY 1, 2"""

FARE_PER_MILE_BY_RATECODE_SQL = f"""SELECT ratecode, count(*) AS trips,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance_trips,
  sum(CAST(fare_amount AS DOUBLE)) FILTER (WHERE trip_distance > 0)
    / sum(CAST(trip_distance AS DOUBLE)) FILTER (WHERE trip_distance > 0) AS fare_per_mile,
  avg(CAST(fare_amount AS DOUBLE)) AS avg_fare
FROM ({CLEAN_BACKFILL_SQL}) c GROUP BY 1"""

TRIP_DURATION_QUANTILES_SQL = f"""SELECT pickup_location_id, count(*) AS trips,
  percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration) AS median_minutes,
  percentile_disc(0.9) WITHIN GROUP (ORDER BY trip_duration) AS p90_minutes
FROM ({CLEAN_BACKFILL_SQL}) c WHERE pickup_location_id IS NOT NULL GROUP BY 1"""

BUSIEST_HOUR_PER_ZONE_SQL = f"""WITH h AS (
  SELECT pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n
  FROM ({CLEAN_BACKFILL_SQL}) c WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2)
SELECT pickup_location_id, arg_max(hour, n * 100 - hour) AS busiest_hour, max(n) AS trips_in_hour,
  CAST(sum(n) AS BIGINT) AS trips_total
FROM h GROUP BY 1"""

TOP_ROUTES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS rank,
  pickup_location_id, dropoff_location_id, trips, avg_duration, avg_total
FROM (SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(trip_duration) AS avg_duration,
        avg(CAST(total_amount AS DOUBLE)) AS avg_total
      FROM ({CLEAN_BACKFILL_SQL}) c
      WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2) r
ORDER BY trips DESC, pickup_location_id, dropoff_location_id LIMIT 20"""

LATE_TRIP_ROWS_SQL = f"""SELECT source_file, {_FILE_MONTH} AS file_month,
  CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
  tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, total_amount
FROM (SELECT DISTINCT source_file, {_RAW} FROM taxi_trips) d
WHERE CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) <> {_FILE_MONTH}"""

MONTHLY_QUALITY_PROFILE_SQL = f"""WITH t AS (SELECT {_FILE_MONTH} AS m, * FROM taxi_trips),
d AS (SELECT m, count(*) AS distinct_rows FROM (SELECT DISTINCT m, {_RAW} FROM t) x GROUP BY m)
SELECT t.m AS source_month, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS repeated_rows,
  count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
  count(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_location,
  count(*) FILTER (WHERE payment_type IS NULL) AS null_payment_type,
  count(*) FILTER (WHERE total_amount < 0) AS refund_rows,
  count(*) FILTER (WHERE VendorID IS NULL OR VendorID NOT BETWEEN 1 AND 2) AS bad_vendor,
  count(*) FILTER (WHERE RatecodeID IS NOT NULL AND RatecodeID NOT BETWEEN 1 AND 6) AS bad_ratecode,
  count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT BETWEEN 1 AND 6) AS bad_payment,
  count(*) FILTER (WHERE CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) IS DISTINCT FROM t.m) AS late_rows
FROM t JOIN d ON t.m = d.m
GROUP BY t.m"""

REJECTED_TRIP_ROWS_SQL = f"""SELECT m AS source_month,
  CASE WHEN NOT coalesce(VendorID BETWEEN 1 AND 2, false) THEN 'vendor'
       WHEN NOT coalesce(RatecodeID BETWEEN 1 AND 6, false) THEN 'ratecode'
       WHEN NOT coalesce(tpep_pickup_datetime >= m AND tpep_pickup_datetime < m + INTERVAL 1 MONTH, false) THEN 'pickup_window'
       WHEN NOT coalesce(tpep_dropoff_datetime >= m AND tpep_dropoff_datetime < m + INTERVAL 1 MONTH, false) THEN 'dropoff_window'
       ELSE 'negative_or_null' END AS reason,
  {_RAW}
FROM (SELECT DISTINCT {_FILE_MONTH} AS m, {_RAW} FROM taxi_trips) d
WHERE NOT coalesce({_VALID}, false)"""

TIP_RATE_BY_HOUR_AND_PAYMENT_SQL = f"""SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, payment_type, count(*) AS trips,
  count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
  CAST(count(*) FILTER (WHERE tip_amount > 0) AS DOUBLE) / count(*) AS tip_share,
  avg(CASE WHEN fare_amount > 0 THEN 100.0 * CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) END) AS avg_tip_pct
FROM ({CLEAN_BACKFILL_SQL}) c GROUP BY 1, 2"""

AIRPORT_TRIP_SUMMARY_SQL = f"""SELECT source_month, pickup_location_id, count(*) AS trips,
  count(*) FILTER (WHERE ratecode = 'JFK') AS flat_fare_trips,
  avg(CAST(total_amount AS DOUBLE)) AS avg_total,
  round_even(sum(CAST(airport_fee AS DOUBLE)), 2) AS airport_fees
FROM ({CLEAN_BACKFILL_SQL}) c
WHERE pickup_location_id IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airports')
GROUP BY 1, 2"""

DUPLICATE_TRIP_KEYS_SQL = f"""SELECT trip_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM ({CLEAN_BACKFILL_SQL}) c GROUP BY ALL) g
GROUP BY trip_key HAVING sum(n) >= 2"""

REDELIVERY_CHANGES_SQL = f"""WITH r AS (SELECT source_file, landed_at, {_RAW} FROM taxi_trips),
firsts AS (SELECT source_file, min(landed_at) AS first_landed FROM r GROUP BY 1),
m AS (SELECT r.*,
        min(landed_at) OVER (PARTITION BY source_file, {_RAW}) AS first_seen,
        min(landed_at) OVER (PARTITION BY source_file, {", ".join(c.strip() for c in _RAW.split(",") if c.strip() not in ("tip_amount", "total_amount"))}) AS first_like
      FROM r)
SELECT m.source_file, m.landed_at, count(*) AS rows,
  count(*) FILTER (WHERE first_seen < m.landed_at) AS repeated_rows,
  count(*) - count(*) FILTER (WHERE first_seen < m.landed_at) AS new_rows,
  count(*) FILTER (WHERE NOT first_seen < m.landed_at AND first_like < m.landed_at) AS corrected_rows
FROM m JOIN firsts f ON m.source_file = f.source_file
WHERE m.landed_at > f.first_landed
GROUP BY 1, 2"""

DASHBOARD_SUBTOTALS_SQL = f"""{_DIM},
b AS (SELECT location_id, min(borough) AS borough FROM dim GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS source_month, borough AS pickup_borough, payment_type,
        total_amount, pickup_location_id
      FROM ({WAREHOUSE_FACT_SQL}) f LEFT JOIN b ON f.pickup_location_id = b.location_id)
SELECT source_month, pickup_borough, payment_type, grouping(source_month) = 1 AS all_months,
  grouping(pickup_borough) = 1 AS all_boroughs, grouping(payment_type) = 1 AS all_payments, count(*) AS trips,
  round_even(sum(CAST(total_amount AS DOUBLE)), 2) AS revenue, count(DISTINCT pickup_location_id) AS active_zones
FROM t GROUP BY CUBE (source_month, pickup_borough, payment_type) HAVING count(*) > 0"""

# Clean rows of every delivery, each valid until the next delivery that holds its trip key.
FACT_TRIP_HISTORY_SQL = f"""SELECT * EXCLUDE (source_month, landed_at), landed_at AS valid_from,
  min(landed_at) OVER (PARTITION BY trip_key ORDER BY landed_at
    RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
FROM (SELECT {_FACT_PROJECTION}, landed_at
      FROM (SELECT DISTINCT source_file, landed_at, {_FILE_MONTH} AS m, {_RAW} FROM taxi_trips) d
      WHERE {_VALID}) c"""

WAREHOUSE_REBUILD_CHECK_SQL = f"""WITH both_sides AS (
  SELECT *, 1 AS w, 0 AS r FROM ({WAREHOUSE_FACT_SQL}) f
  UNION ALL BY NAME SELECT * EXCLUDE (source_month), 0 AS w, 1 AS r FROM ({CLEAN_BACKFILL_SQL}) c
), n AS (SELECT * EXCLUDE (w, r), sum(w) AS w, sum(r) AS r FROM both_sides GROUP BY ALL)
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS source_month, CAST(sum(w) AS BIGINT) AS warehouse_rows,
  CAST(sum(r) AS BIGINT) AS rebuilt_rows, CAST(sum(greatest(w - r, 0)) AS BIGINT) AS only_warehouse,
  CAST(sum(greatest(r - w, 0)) AS BIGINT) AS only_rebuilt
FROM n GROUP BY 1"""
