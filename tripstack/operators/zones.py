"""Zone names and zone demand: one name for all spellings, and days compared with their usual level."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripstack.operators.metrics import daily_zone_aggregate

#: Days back to the same weekday in the four weeks before.
SAME_WEEKDAYS = (7, 14, 21, 28)


#: Unicode white space.
_WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names without differences in letter case, composed characters, outer white space and the kind of inner one."""
    return names.map(lambda n: unicodedata.normalize("NFD", _WHITE.sub(" ", unicodedata.normalize("NFD", n).casefold()).strip(" ")))


def zone_names(trips: DataFrame) -> DataFrame:
    """(spelling, pickup_zone, trips): every spelling with the most frequent one of its zone, ties in code-point order.

    Python sees each distinct spelling once.
    """
    counts = trips.groupBy(F.col("pickup_zone").alias("spelling")).agg(F.count(F.lit(1)).alias("trips"))
    keyed = counts.withColumn("_zone", folded("spelling"))
    best = keyed.groupBy("_zone").agg(F.min(F.struct((-F.col("trips")).alias("less"), "spelling")).alias("best"))
    return keyed.join(best, "_zone").select("spelling", F.col("best.spelling").alias("pickup_zone"), "trips")


def conformed_zone_metrics(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Daily zone metrics over all spellings of a zone, not rounded, with the number of spellings of that day."""
    renamed = trips.withColumnRenamed("pickup_zone", "spelling").join(names.select("spelling", "pickup_zone"), "spelling")
    spellings = renamed.select("pickup_date", "pickup_zone", "spelling").distinct().groupBy("pickup_date", "pickup_zone").agg(
        F.count(F.lit(1)).alias("spellings"))
    return daily_zone_aggregate(renamed).join(spellings, ["pickup_date", "pickup_zone"])


def demand_gaps(trips: DataFrame) -> DataFrame:
    """Trips of every zone and calendar date against the median of the same weekday in the four weeks before.

    Rows run from the zone's first date to the newest date of all zones; days without trips count as 0.
    """
    daily = trips.where("pickup_date IS NOT NULL AND pickup_zone IS NOT NULL").groupBy("pickup_zone", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"))
    newest = F.broadcast(daily.agg(F.max("pickup_date").alias("_newest")))  # one row
    spans = daily.groupBy("pickup_zone").agg(F.min("pickup_date").alias("_first")).join(newest)
    every = spans.select("pickup_zone", F.explode(F.sequence("_first", "_newest")).alias("pickup_date"))
    filled = every.join(daily, ["pickup_zone", "pickup_date"], "left").fillna(0, ["trips"])
    by_day = Window.partitionBy("pickup_zone").orderBy("pickup_date")
    earlier = F.sort_array(F.array_compact(F.array(*[F.lag("trips", d).over(by_day) for d in SAME_WEEKDAYS])))
    n = F.size("_weeks")
    middle = (F.get("_weeks", F.floor((n - 1) / 2).cast("int")) + F.get("_weeks", F.floor(n / 2).cast("int"))) / 2
    usual = F.when(n > 0, middle).cast("double")
    return filled.withColumn("_weeks", earlier).select(
        "pickup_zone", "pickup_date", "trips", n.alias("weeks_compared"), usual.alias("usual_trips"),
        (F.col("trips") - usual).alias("deviation"),
    )
