"""SQL fragments shared by the reference statements of the jobs (DuckDB dialect)."""

# Unicode white space, as code points: tab..carriage return, space, next line,
# no-break space, ogham space mark, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CODE_POINTS = (9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196,
                           8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)

WHITE_SPACE_SQL = " || ".join(f"chr({c})" for c in WHITE_SPACE_CODE_POINTS)

WALL_CLOCK_REGEX = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?"
DECIMAL_REGEX = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def wall_clock(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{WALL_CLOCK_REGEX}') THEN "
        f"try_strptime({c}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END"
    )


def decimal_text(c: str) -> str:
    t = f"trim({c}, ws.w)"
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_REGEX}') AND isfinite(try_cast({t} AS DOUBLE)) "
        f"THEN try_cast({t} AS DOUBLE) END"
    )


COERCED_TRIP_RECORDS = f"""
ws AS (SELECT {WHITE_SPACE_SQL} AS w),
coerced AS (
  SELECT r.source_file, r.arrived_at, r.line_no, r.trip_id,
         {wall_clock('r.pickup_datetime')} AS pickup_datetime,
         {wall_clock('r.dropoff_datetime')} AS dropoff_datetime,
         r.pickup_zone, r.dropoff_zone,
         {decimal_text('r.passenger_count')} AS passenger_count,
         {decimal_text('r.trip_distance')} AS trip_distance,
         {decimal_text('r.fare_amount')} AS fare_amount,
         {decimal_text('r.tip_amount')} AS tip_amount,
         r.payment_type,
         coalesce(length(trim(r.trip_id, ws.w)) > 0, false) AS has_id
  FROM trip_records r, ws
),
flagged AS (
  SELECT *, coalesce(has_id AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                     AND dropoff_datetime > pickup_datetime AND pickup_zone IS NOT NULL
                     AND dropoff_zone IS NOT NULL AND trip_distance > 0 AND fare_amount >= 0, false) AS is_valid
  FROM coerced
)"""


def clean_from(source: str) -> str:
    """CTE body: last valid row per trip_id of ``source`` with derived features."""
    return f"""
  SELECT trip_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone, passenger_count,
         trip_distance, fare_amount, tip_amount, payment_type,
         (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_minutes,
         fare_amount + coalesce(tip_amount, 0.0) AS revenue,
         CAST(pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(CASE WHEN hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END AS INTEGER) AS is_peak
  FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at DESC, line_no DESC, source_file DESC) AS rn
    FROM {source} WHERE is_valid
  ) WHERE rn = 1"""


ADMISSION = """
admission AS (
  SELECT source_file, arrived_at, count(*) AS raw_rows, count(*) FILTER (WHERE is_valid) AS valid_rows,
         CASE WHEN NOT (lower(source_file) LIKE '%.csv' OR lower(source_file) LIKE '%.parquet') THEN 'unsupported_suffix'
              WHEN count(*) FILTER (WHERE is_valid) = 0 THEN 'no_valid_rows' END AS reason
  FROM flagged GROUP BY source_file, arrived_at
)"""


def half_up(expr: str, places: int) -> str:
    """Round half away from zero."""
    return f"round({expr}, {places})"


def gold_from(source: str, *, rounded: bool, count_rows: bool = False, drop_null_keys: bool = False) -> str:
    count = "count(*)" if count_rows else "count(trip_id)"
    where = "WHERE pickup_date IS NOT NULL AND pickup_zone IS NOT NULL" if drop_null_keys else ""
    if rounded:
        cols = (half_up("sum(revenue)", 2), half_up("avg(trip_distance)", 2),
                half_up("avg(trip_minutes)", 2), half_up("avg(CAST(is_peak AS DOUBLE))", 4))
    else:
        cols = ("sum(revenue)", "avg(trip_distance)", "avg(trip_minutes)", "avg(CAST(is_peak AS DOUBLE))")
    return f"""
  SELECT pickup_date, pickup_zone, CAST({count} AS BIGINT) AS trip_count, {cols[0]} AS total_revenue,
         {cols[1]} AS avg_distance, {cols[2]} AS avg_trip_minutes, {cols[3]} AS peak_trip_share
  FROM {source} {where} GROUP BY pickup_date, pickup_zone"""
