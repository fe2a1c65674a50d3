"""Analytic reports over clean trips (the backfilled clean layer).

All are grouped aggregates with map-side partial aggregation. Where a report
needs an order inside groups (top-k, quantiles, running totals), the rows are
first reduced to one row per (group, value) so that even the hottest group
holds a bounded number of rows, never its raw trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import round_money
from cabflow.operators.zones import location_names
from cabflow.session import materialize


def _count() -> Column:
    return F.count(F.lit(1))


def _dsum(col: str) -> Column:
    return F.sum(F.col(col).cast("double"))


def revenue_by_month_and_zone(clean: DataFrame) -> DataFrame:
    return clean.groupBy("source_month", "pickup_location_id").agg(
        _count().alias("trips"),
        round_money(_dsum("total_amount")).alias("revenue"),
        round_money(_dsum("tip_amount")).alias("tips"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_distance"),
    )


def borough_of_ids(dim: DataFrame) -> DataFrame:
    """One borough per location id: the smallest borough text among its rows."""
    return dim.groupBy("location_id").agg(F.min("borough").alias("borough"))


def borough_flow_matrix(clean: DataFrame, dim: DataFrame) -> DataFrame:
    boroughs = borough_of_ids(dim)
    pu = boroughs.select(F.col("location_id").alias("pu_id"), F.col("borough").alias("pickup_borough"))
    do = boroughs.select(F.col("location_id").alias("do_id"), F.col("borough").alias("dropoff_borough"))
    trips = clean.select("pickup_location_id", "dropoff_location_id", "total_amount")
    joined = trips.join(pu, trips["pickup_location_id"] == pu["pu_id"], "left").join(
        do, trips["dropoff_location_id"] == do["do_id"], "left"
    )
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(
        _count().alias("trips"), round_money(_dsum("total_amount")).alias("revenue")
    )


def dashboard_subtotals(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips, revenue and active pickup zones for every combination of month, pickup borough and
    payment type, and for every subtotal over them. The ``all_`` columns mark what a subtotal
    spans, which tells it from a group of NULLs.

    The trips are reduced to one row per month, payment type and zone first, so the eight
    groupings repeat that small table and not the fact."""
    month = F.trunc("pickup_datetime", "month").alias("source_month")
    per_zone = fact.groupBy(month, "payment_type", "pickup_location_id").agg(_count().alias("n"), _dsum("total_amount").alias("amount"))
    boroughs = borough_of_ids(dim).withColumnRenamed("borough", "pickup_borough")
    named = per_zone.join(boroughs, F.col("pickup_location_id") == F.col("location_id"), "left")
    levels = {"source_month": "all_months", "pickup_borough": "all_boroughs", "payment_type": "all_payments"}
    return (
        named.cube(*levels)
        .agg(
            *[(F.grouping(c) == 1).alias(flag) for c, flag in levels.items()],
            F.sum("n").alias("trips"),
            round_money(F.sum("amount")).alias("revenue"),
            F.count_distinct("pickup_location_id").alias("active_zones"),
        )
    )


def tip_rate_by_hour_and_payment(clean: DataFrame) -> DataFrame:
    tip = F.col("tip_amount").cast("double")
    fare = F.col("fare_amount").cast("double")
    return (
        clean.select(F.hour("pickup_datetime").cast("int").alias("hour"), "payment_type", "tip_amount", "fare_amount")
        .groupBy("hour", "payment_type")
        .agg(
            _count().alias("trips"),
            F.count(F.when(tip > 0, 1)).alias("tipped_trips"),
            F.avg(F.when(fare > 0, F.lit(100.0) * tip / fare)).alias("avg_tip_pct"),
        )
        .select(
            "hour",
            "payment_type",
            "trips",
            "tipped_trips",
            (F.col("tipped_trips") / F.col("trips")).cast("double").alias("tip_share"),
            "avg_tip_pct",
        )
    )


def daily_trip_counts(clean: DataFrame) -> DataFrame:
    return (
        clean.select(F.to_date("pickup_datetime").alias("pickup_date"), "passenger_count", "total_amount")
        .groupBy("pickup_date")
        .agg(
            _count().alias("trips"),
            F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
            round_money(_dsum("total_amount")).alias("revenue"),
        )
    )


def fare_per_mile_by_ratecode(clean: DataFrame) -> DataFrame:
    dist = F.col("trip_distance").cast("double")
    fare = F.col("fare_amount").cast("double")
    return clean.groupBy("ratecode").agg(
        _count().alias("trips"),
        F.count(F.when(dist == 0, 1)).alias("zero_distance_trips"),
        F.try_divide(F.sum(F.when(dist > 0, fare)), F.sum(F.when(dist > 0, dist))).alias("fare_per_mile"),
        F.avg(fare).alias("avg_fare"),
    )


def airport_ids(zone_lookup: DataFrame) -> DataFrame:
    """Location ids of zones whose service zone is exactly 'Airports'."""
    return zone_lookup.where(F.col("service_zone") == "Airports").select(
        F.col("LocationID").cast("int").alias("location_id")
    ).distinct()


def airport_trip_summary(clean: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    ids = airport_ids(zone_lookup)
    at_airports = clean.join(ids, clean["pickup_location_id"] == ids["location_id"], "left_semi")
    return at_airports.groupBy("source_month", "pickup_location_id").agg(
        _count().alias("trips"),
        F.count(F.when(F.col("ratecode") == "JFK", 1)).alias("flat_fare_trips"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_total"),
        round_money(_dsum("airport_fee")).alias("airport_fees"),
    )


def top_pickup_zones_per_borough(clean: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        clean.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(_count().alias("trips"))
        .withColumnRenamed("pickup_location_id", "location_id")
    )
    named = counts.join(location_names(dim), "location_id")
    w = Window.partitionBy("borough").orderBy(F.desc("trips"), F.asc("location_id"))
    return (
        named.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("borough", F.col("rank").cast("int").alias("rank"), "location_id", "zone", "trips")
    )


def route_stats(clean: DataFrame) -> DataFrame:
    """Trips, mean duration and mean total per ordered (pickup, dropoff) pair."""
    return (
        clean.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            _count().alias("trips"),
            F.avg("trip_duration").alias("avg_duration"),
            F.avg(F.col("total_amount").cast("double")).alias("avg_total"),
        )
    )


def top_routes(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest pairs. ``orderBy().limit()`` plans as a top-k per task and one
    merge of k rows per task, not a global sort."""
    top = route_stats(clean).orderBy(F.desc("trips"), "pickup_location_id", "dropoff_location_id").limit(k)
    w = Window.orderBy(F.desc("trips"), "pickup_location_id", "dropoff_location_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "pickup_location_id",
        "dropoff_location_id",
        "trips",
        "avg_duration",
        "avg_total",
    )


def busiest_hour_per_zone(clean: DataFrame) -> DataFrame:
    per_hour = (
        clean.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
        .agg(_count().alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return per_hour.groupBy("pickup_location_id").agg(best.alias("b"), F.sum("n").alias("trips_total")).select(
        "pickup_location_id",
        (-F.col("b.neg_hour")).cast("int").alias("busiest_hour"),
        F.col("b.n").alias("trips_in_hour"),
        F.col("trips_total").cast("bigint").alias("trips_total"),
    )


def zone_month_growth(clean: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Pickups per (id, month) for every id with a trip and every month of the range,
    zero-filled, with the previous month's count and the relative change."""
    with_id = clean.where(F.col("pickup_location_id").isNotNull())
    counts = materialize(with_id.groupBy("pickup_location_id", "source_month").agg(_count().alias("trips")))
    ids = counts.select("pickup_location_id").distinct()
    months = F.sequence(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)), F.expr("interval 1 month"))
    grid = ids.select("pickup_location_id", F.explode(months).alias("source_month"))
    filled = grid.join(counts, ["pickup_location_id", "source_month"], "left").select(
        "pickup_location_id", "source_month", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )
    w = Window.partitionBy("pickup_location_id").orderBy("source_month")
    prev = F.lag("trips").over(w)
    return filled.select(
        "pickup_location_id",
        "source_month",
        "trips",
        prev.alias("prev_trips"),
    ).withColumn(
        "growth",
        F.when(F.col("prev_trips").isNull() | (F.col("prev_trips") == 0), F.lit(None).cast("double")).otherwise(
            ((F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")).cast("double")
        ),
    )


def rolling_7day_trips(clean: DataFrame, days: int = 7) -> DataFrame:
    """Daily pickups with a trailing ``days``-day total, every date in range filled.

    The trailing total is an aggregate, not a global window: each day's count is
    sent to the ``days`` dates whose window contains it and summed there.
    """
    daily = materialize(clean.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(_count().alias("n")))
    bounds = daily.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("pickup_date"))
    spread = daily.select(
        F.explode(F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days - 1))).alias("pickup_date"), "n"
    )
    trailing = spread.groupBy("pickup_date").agg(F.sum("n").alias("trips_7d"))
    return (
        calendar.join(daily, "pickup_date", "left")
        .join(trailing, "pickup_date", "left")
        .select(
            "pickup_date",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("trips_on_day"),
            F.coalesce("trips_7d", F.lit(0)).cast("bigint").alias("trips_7d"),
        )
    )


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles (the value at 1-based position ceil(p * n)) per group.

    ``percentile_disc`` keeps a value -> count map per group and merges it
    map-side, so a hot group costs memory per distinct value, not per row.
    """
    aggs = [
        F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {value})").cast("double").alias(name)
        for name, p in probs.items()
    ]
    return df.groupBy(group).agg(_count().alias("trips"), *aggs)


def trip_duration_quantiles(clean: DataFrame) -> DataFrame:
    with_id = clean.where(F.col("pickup_location_id").isNotNull())
    return exact_quantiles(with_id, "pickup_location_id", "trip_duration", {"median_minutes": 0.5, "p90_minutes": 0.9})


def vendor_monthly_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("source_month", "vendor").agg(
        _count().alias("trips"),
        round_money(_dsum("total_amount")).alias("revenue"),
        F.avg("trip_duration").alias("avg_duration"),
        F.avg(F.when(F.col("payment_type") == "Cash", 1.0).otherwise(0.0)).alias("cash_share"),
    )


def unmatched_pickup_trips(clean: DataFrame, dim: DataFrame) -> DataFrame:
    ids = dim.select("location_id").distinct()
    unmatched = clean.join(ids, clean["pickup_location_id"] == ids["location_id"], "left_anti")
    return unmatched.groupBy("pickup_location_id").agg(
        _count().alias("trips"), round_money(_dsum("total_amount")).alias("revenue")
    )


def duplicate_trip_keys(clean: DataFrame) -> DataFrame:
    """Keys on two or more rows, with their row count and distinct-row count.

    Two aggregates: per distinct row, then per key. Clean trips come
    hash-partitioned on their pickup time (see ``cleaning.clean_trips``), which
    satisfies the first grouping; the second shuffles keys and counts alone.
    """
    cols = clean.columns
    per_row = clean.groupBy(*cols).agg(_count().alias("n"))
    return (
        per_row.groupBy("trip_key")
        .agg(F.sum("n").cast("bigint").alias("rows"), _count().cast("bigint").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def trips_with_zone_names(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row with pickup and dropoff borough and zone names; an unmatched
    side gets NULLs; an id with two dimension rows repeats the trip."""
    names = dim.select("location_id", "borough", "zone")
    pu = names.select(
        F.col("location_id").alias("_pu"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")
    )
    do = names.select(
        F.col("location_id").alias("_do"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone")
    )
    out = fact.join(pu, fact["pickup_location_id"] == pu["_pu"], "left")
    out = out.join(do, out["dropoff_location_id"] == do["_do"], "left")
    return out.drop("_pu", "_do")


def peak_trips_in_progress(clean: DataFrame) -> DataFrame:
    """Per date, the most trips under way at one moment and when that peak began.

    Trips are cut at midnight and reduced to changes per second, so the running sum sees at most
    one row per second of a date, however many trips there are."""
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    last = F.to_date(end - F.expr("interval 1 microsecond"))
    days = clean.where(end > start).select(start.alias("a"), end.alias("b"), F.explode(F.sequence(F.to_date(start), last)).alias("trip_date"))
    midnight = F.date_add("trip_date", 1).cast("timestamp")
    begins = F.struct(F.greatest("a", F.col("trip_date").cast("timestamp")).alias("at"), F.lit(1).alias("change"))
    stops = F.struct(F.when(F.col("b") < midnight, F.col("b")).alias("at"), F.lit(-1).alias("change"))
    changes = (
        days.select("trip_date", F.explode(F.array(begins, stops)).alias("e"))
        .where("e.at is not null")
        .groupBy("trip_date", F.col("e.at").alias("at"))
        .agg(F.sum("e.change").alias("change"))
    )
    running = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    peak = F.max(F.struct(F.col("trips"), (-F.unix_micros("at")).alias("early"), F.col("at"))).alias("p")
    return changes.select("trip_date", "at", running.alias("trips")).groupBy("trip_date").agg(peak).select(
        "trip_date", F.col("p.trips").alias("peak_trips"), F.col("p.at").alias("peak_start")
    )
