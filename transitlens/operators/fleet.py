"""How many vehicles a timetable needs on the road, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_SEC = 3600
DAY_HOURS = 24


def trip_spans(fact: DataFrame) -> DataFrame:
    """``trip_id`` and its first departure and last arrival, ``starts`` and ``ends``, for trips that take time."""
    return fact.groupBy("trip_id").agg(F.min("departure_sec").alias("starts"), F.max("arrival_sec").alias("ends")).where("ends > starts")


def vehicles_in_service(fact: DataFrame, trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Vehicles under way in every hour of every calendar date: the most at one moment, and their hours.

    Each trip under way needs one vehicle, from its first departure up to its last
    arrival; hours past midnight belong to the next calendar date. ``dates`` has
    the ``service_id`` that run on each ``service_date``. Dates with the same
    number of trips starting and ending at a moment add up before anything is
    expanded, so the work follows the different times of a day, not the trips.
    """
    spans = trip_spans(fact)
    running = dates.select("service_date", "service_id").distinct()
    services = trips.select("trip_id", "service_id").distinct()
    # Trips of several services run once on a date on which more than one of them runs.
    sets = services.groupBy("trip_id").agg(F.sort_array(F.collect_set("service_id")).alias("services"))
    moments = spans.join(sets, "trip_id").select("services", F.explode(F.array(
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("m")).groupBy(
        "services", "m.at").agg(F.sum("m.change").alias("change")).checkpoint()
    used = moments.select("services").distinct()
    days = used.select("services", F.explode("services").alias("service_id")).join(running, "service_id").select(
        "services", "service_date").distinct()
    day = F.to_date("service_date", "yyyyMMdd")
    by_date = moments.join(days, "services").groupBy(
        F.unix_date(day).cast("bigint").alias("day"), "at").agg(F.sum("change").alias("change"))
    # Seconds are counted on from one date to the next, so that trips past midnight meet those of the new day.
    changes = by_date.groupBy((F.col("day") * DAY_HOURS * HOUR_SEC + F.col("at")).alias("at")).agg(F.sum("change").alias("change"))
    hours = changes.withColumn("hour", F.floor(F.col("at") / HOUR_SEC)).checkpoint()
    # Running sums: within each hour, then over the hours, of which there are few however many trips run.
    totals = hours.groupBy("hour").agg(F.sum("change").alias("net"))
    ordered = Window.orderBy("hour")
    carried = totals.select("hour", F.coalesce(F.sum("net").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                            (F.coalesce(F.lead("hour").over(ordered), F.col("hour") + 1)).alias("next"), "net")
    own = Window.partitionBy("hour").orderBy("at")
    after = F.sum("change").over(own)
    steps = hours.withColumns({"after": after, "until": F.coalesce(F.lead("at").over(own), (F.col("hour") + 1) * HOUR_SEC),
                               "first": F.min("at").over(Window.partitionBy("hour"))})
    busy = steps.join(carried.select("hour", "before"), "hour").groupBy("hour").agg(
        F.greatest(F.max(F.col("before") + F.col("after")),
                   F.max(F.when(F.col("first") > F.col("hour") * HOUR_SEC, F.col("before")).otherwise(0))).alias("peak"),
        (F.sum((F.col("before") + F.col("after")) * (F.col("until") - F.col("at")))
         + F.max(F.col("before") * (F.col("first") - F.col("hour") * HOUR_SEC))).alias("seconds"))
    # Hours in which no trip starts or ends keep the vehicles of the hour before.
    quiet = carried.where("next > hour + 1 and before + net > 0").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), (F.col("before") + F.col("net")).alias("peak"))
    rows = busy.unionByName(quiet.withColumn("seconds", F.col("peak") * HOUR_SEC)).where("peak > 0")
    return rows.select(
        F.date_format(F.date_from_unix_date(F.floor(F.col("hour") / DAY_HOURS).cast("int")), "yyyyMMdd").alias("calendar_date"),
        F.pmod("hour", F.lit(DAY_HOURS)).cast("int").alias("hour_of_day"), F.col("peak").cast("bigint").alias("peak_vehicles"),
        (F.col("seconds") / F.lit(float(HOUR_SEC))).alias("vehicle_hours"))
