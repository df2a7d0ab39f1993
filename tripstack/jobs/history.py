"""Jobs that explain what each landed delivery changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.jobs.sql_parts import COERCED_TRIP_RECORDS
from tripstack.operators import history
from tripstack.sources.tables import read_table

_VALUES = """pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone, passenger_count, trip_distance, fare_amount,
         tip_amount, payment_type, trip_minutes, revenue, pickup_date, pickup_hour, is_peak"""

# Every admitted delivery's clean trips; ``ord`` numbers the deliveries, ``old`` is the trip's previous row.
_DELIVERED = f"""{COERCED_TRIP_RECORDS},
lines AS (
  SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_minutes,
         fare_amount + coalesce(tip_amount, 0.0) AS revenue, CAST(pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) AS INTEGER) AS is_peak,
         row_number() OVER (PARTITION BY source_file, arrived_at, trip_id ORDER BY line_no DESC) AS rn
  FROM flagged WHERE is_valid AND regexp_matches(lower(source_file), '[.](csv|parquet)$')
),
delivered AS (SELECT *, dense_rank() OVER (ORDER BY arrived_at, source_file) AS ord FROM lines WHERE rn = 1),
chained AS (
  SELECT *, lag(struct_pack(d := pickup_date, z := pickup_zone, v := CAST(row({_VALUES}) AS VARCHAR))) OVER w AS old,
         lead(ord) OVER w AS next_ord
  FROM delivered WINDOW w AS (PARTITION BY trip_id ORDER BY ord)
)"""


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.clean_deliveries(read_table(spark, tables_dir, "trip_records"))


def trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each trip, with the time in which the incremental load held it."""
    return history.trip_versions(_deliveries(spark, tables_dir))


TRIP_HISTORY_SQL = f"""
WITH {_DELIVERED}
SELECT trip_id, row_number() OVER w AS version, source_file, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to, {_VALUES}
FROM chained WHERE old IS NULL OR old.v <> CAST(row({_VALUES}) AS VARCHAR) WINDOW w AS (PARTITION BY trip_id ORDER BY ord)"""


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, how many trips and corrections the mart's 62-day lookback misses."""
    return history.delivery_lateness(_deliveries(spark, tables_dir))


DELIVERY_LATENESS_SQL = f"""
WITH {_DELIVERED},
n AS (SELECT a.ord, max(b.pickup_date) AS newest FROM (SELECT DISTINCT ord FROM delivered) a LEFT JOIN delivered b ON b.ord < a.ord GROUP BY a.ord),
f AS (SELECT *, coalesce(newest - pickup_date > 62, false) AS late, coalesce(newest - old.d > 62, false) AS was_late FROM chained JOIN n USING (ord))
SELECT source_file, arrived_at, newest AS newest_before, count(*) AS trips, count(*) FILTER (late) AS late_trips,
       count(*) FILTER (late AND old IS NOT NULL) AS late_corrections, count(*) FILTER (NOT late AND was_late) AS moved_from_late
FROM f GROUP BY ALL"""


def gold_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every published daily zone figure changed afterwards."""
    return history.gold_restatements(_deliveries(spark, tables_dir))


# Gold is counted anew after every delivery and compared with the one before.
GOLD_RESTATEMENTS_SQL = f"""
WITH {_DELIVERED},
d AS (SELECT DISTINCT ord, arrived_at FROM delivered),
k AS (SELECT DISTINCT pickup_date, pickup_zone FROM delivered),
g AS (SELECT d.ord, d.arrived_at AS moment, k.*, count(c.trip_id) AS n, coalesce(sum(c.revenue), 0) AS r
      FROM d CROSS JOIN k LEFT JOIN chained c ON c.pickup_date = k.pickup_date AND c.pickup_zone = k.pickup_zone
        AND c.ord <= d.ord AND (c.next_ord IS NULL OR c.next_ord > d.ord) GROUP BY ALL),
s AS (SELECT *, coalesce(sum(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS unseen,
             n <> lag(n) OVER w OR abs(r - lag(r) OVER w) >= 0.005 AS changed
      FROM g WINDOW w AS (PARTITION BY pickup_date, pickup_zone ORDER BY ord))
SELECT pickup_date, pickup_zone, min(moment) FILTER (n > 0) AS first_published, arg_min(n, ord) FILTER (n > 0) AS first_trips,
       arg_min(r, ord) FILTER (n > 0) AS first_revenue, arg_max(n, ord) AS final_trips, arg_max(r, ord) AS final_revenue,
       count(*) FILTER (changed AND NOT unseen) AS restatements, max(moment) FILTER (changed AND NOT unseen) AS last_restated
FROM s GROUP BY pickup_date, pickup_zone"""


def trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row that its delivery's clean trips leave out, with all its faults."""
    raw = "trip_id", "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone", "passenger_count", "trip_distance", "fare_amount"
    rows = history.quarantined_rows(read_table(spark, tables_dir, "trip_records"))
    return rows.select("source_file", "arrived_at", "line_no", *raw, "tip_amount", "payment_type", "reasons")


TRIP_QUARANTINE_SQL = f"""
WITH {COERCED_TRIP_RECORDS},
last AS (SELECT source_file, arrived_at, trip_id, max(line_no) AS line_no FROM flagged WHERE is_valid GROUP BY ALL)
SELECT r.source_file, r.arrived_at, r.line_no, r.trip_id, r.pickup_datetime, r.dropoff_datetime, r.pickup_zone, r.dropoff_zone,
       r.passenger_count, r.trip_distance, r.fare_amount, r.tip_amount, r.payment_type,
       CASE WHEN f.is_valid THEN ['superseded'] ELSE list_sort(list_filter([
         CASE WHEN NOT f.has_id THEN 'blank_trip_id' END,
         CASE WHEN f.pickup_datetime IS NULL THEN 'bad_pickup_time' END,
         CASE WHEN f.dropoff_datetime IS NULL THEN 'bad_dropoff_time' END,
         CASE WHEN f.dropoff_datetime <= f.pickup_datetime THEN 'dropoff_not_after_pickup' END,
         CASE WHEN f.pickup_zone IS NULL THEN 'missing_pickup_zone' END,
         CASE WHEN f.dropoff_zone IS NULL THEN 'missing_dropoff_zone' END,
         CASE WHEN f.trip_distance IS NULL OR f.trip_distance <= 0 THEN 'bad_distance' END,
         CASE WHEN f.fare_amount IS NULL OR f.fare_amount < 0 THEN 'bad_fare' END], lambda x: x IS NOT NULL)) END AS reasons
FROM trip_records r JOIN flagged f USING (source_file, arrived_at, line_no)
ANTI JOIN last l ON l.source_file = r.source_file AND l.arrived_at = r.arrived_at AND l.line_no = r.line_no"""
