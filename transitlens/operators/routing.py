"""Travel-time queries on the stop graph: sampled pairs, itineraries, lookups by name.

Every query builds a table of (origin, destination) requests with Spark and
hands it to :mod:`transitlens.operators.shortest_paths`. Samples are drawn by a
seeded hash order, so the same seed and input give the same requests on any
cluster; each draw is bounded by its own size parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.labels import itinerary_text, short_route_text, stop_label
from transitlens.functions.ranking import seeded_top
from transitlens.operators.shortest_paths import reachable_from, shortest_path_pairs
from transitlens.operators.stops import busiest_stop_ids, stop_name_to_id

DEFAULT_SEED = 42
DEFAULT_PAIRS = 300
DEFAULT_HUBS = 20


def sample_stop_pairs(stops: DataFrame, n: int = DEFAULT_PAIRS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` pairs of distinct stop ids drawn without replacement (fewer if there are fewer ids).

    The first ``2n`` ids in seeded hash order are drawn; draws 2i-1 and 2i form
    pair i. Only complete pairs are returned.
    """
    drawn = seeded_top(stops, "stop_id", 2 * n, seed)
    pair_no = F.floor((F.col("draw") + 1) / 2).cast("int")
    return (
        drawn.groupBy(pair_no.alias("pair_no"))
        .agg(
            F.max(F.when(F.col("draw") % 2 == 1, F.col("stop_id"))).alias("origin"),
            F.max(F.when(F.col("draw") % 2 == 0, F.col("stop_id"))).alias("destination"),
            F.count(F.lit(1)).alias("drawn"),
        )
        .where(F.col("drawn") == 2)
        .select("pair_no", "origin", "destination")
    )


def vertex_labels(vertices: DataFrame) -> DataFrame:
    """``stop_id`` and display ``label`` of every vertex: its name or its id as text."""
    return vertices.select("stop_id", stop_label("stop_id", "stop_name").alias("label"))


def path_labels(rows: DataFrame, key: str, labels: DataFrame, path_col: str = "path",
                out: str = "path_names") -> DataFrame:
    """Add the labels of ``path_col``'s stops, in path order, keyed by the unique ``key``.

    The path is exploded with positions, joined to the labels and gathered back
    per row; a row's group is just its own path.
    """
    steps = rows.select(key, F.posexplode(path_col).alias("pos", "stop_id"))
    named = steps.join(labels, "stop_id", "left").select(
        key, "pos", stop_label("stop_id", "label").alias("label")
    )
    gathered = named.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "label"))), lambda e: e["label"]).alias(out)
    )
    return rows.join(gathered, key, "left")


def eta_pairs(edges: DataFrame, vertices: DataFrame, pairs: DataFrame, **options) -> DataFrame:
    """Fastest path for each sampled pair: total seconds, stop count and path."""
    return shortest_path_pairs(edges, pairs, vertices.select("stop_id"), **options)


def eta_itinerary(eta: DataFrame, vertices: DataFrame) -> DataFrame:
    """Minutes, stop count, stop labels in order and the arrow-joined text per pair."""
    named = path_labels(eta, "pair_no", vertex_labels(vertices))
    return named.select(
        "pair_no",
        (F.col("total_sec") / F.lit(60.0)).alias("eta_min"),
        "stop_count",
        "path_names",
        itinerary_text("path_names").alias("path_text"),
    )


def eta_demo(stops: DataFrame, edges: DataFrame, vertices: DataFrame,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """One seeded random pair with names, whether a path exists and a short route text."""
    pair = sample_stop_pairs(stops, 1, seed)
    # Both the answer and its labels read the path, which one search finds.
    eta = eta_pairs(edges, vertices, pair).checkpoint(eager=True)
    named = path_labels(eta, "pair_no", vertex_labels(vertices))
    names = vertices.select("stop_id", "stop_name")
    return (
        named.join(names.withColumnRenamed("stop_id", "origin").withColumnRenamed("stop_name", "origin_name"),
                   "origin", "left")
        .join(names.withColumnRenamed("stop_id", "destination")
              .withColumnRenamed("stop_name", "destination_name"), "destination", "left")
        .select(
            F.col("origin").alias("origin_id"),
            "origin_name",
            F.col("destination").alias("destination_id"),
            "destination_name",
            F.col("total_sec").isNotNull().alias("found"),
            (F.col("total_sec") / F.lit(60.0)).alias("eta_min"),
            "stop_count",
            short_route_text("path_names").alias("route_text"),
        )
    )


def sample_name_pairs(stops: DataFrame, n: int = DEFAULT_PAIRS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` different ordered pairs of two different stop names, drawn with a seed.

    The first ``n + 1`` names in seeded hash order are drawn (all of them when
    there are fewer), numbered 0..k-1. Pair i joins name ``i mod k`` to the name
    ``1 + i div k`` places after it, cyclically, which gives ``min(n, k(k-1))``
    distinct pairs without forming all pairs.
    """
    names = stops.select("stop_name")
    drawn = seeded_top(names, "stop_name", n + 1, seed).withColumn("r", F.col("draw") - 1)
    k = drawn.select(F.count(F.lit(1))).scalar()
    wanted = F.least(F.lit(n), k * (k - 1))
    idx = (
        drawn.sparkSession.range(n).where(F.col("id") < wanted)
        .select(
            F.col("id").alias("i"),
            (F.col("id") % k).alias("a"),
            (F.col("id") % k + 1 + F.floor(F.col("id") / k)) % k,
        )
        .toDF("i", "a", "b")
    )
    first = drawn.select(F.col("r").alias("a"), F.col("stop_name").alias("origin_name"))
    second = drawn.select(F.col("r").alias("b"), F.col("stop_name").alias("destination_name"))
    return idx.join(first, "a").join(second, "b").select("i", "origin_name", "destination_name")


def _resolve(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    ids = stop_name_to_id(stops).select("stop_name", "stop_id")
    return (
        pairs.join(ids.toDF("origin_name", "origin"), "origin_name", "left")
        .join(ids.toDF("destination_name", "destination"), "destination_name", "left")
    )


def _eta_by_names(pairs: DataFrame, stops: DataFrame, edges: DataFrame,
                  vertices: DataFrame, key: str) -> DataFrame:
    resolved = _resolve(pairs, stops).where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    eta = shortest_path_pairs(edges, resolved, vertices.select("stop_id"))
    named = path_labels(eta, key, vertex_labels(vertices))
    return named.select(
        "origin_name",
        "destination_name",
        F.col("origin").alias("origin_id"),
        F.col("destination").alias("destination_id"),
        (F.col("total_sec") / F.lit(60.0)).alias("eta_min"),
        "stop_count",
        itinerary_text("path_names").alias("path_text"),
    )


def eta_by_name(stops: DataFrame, edges: DataFrame, vertices: DataFrame,
                n: int = DEFAULT_PAIRS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fastest travel time for seeded random pairs of stop names.

    A name resolves to the largest stop id carrying it exactly.
    """
    return _eta_by_names(sample_name_pairs(stops, n, seed), stops, edges, vertices, "i")


def eta_for_names(pairs: DataFrame, stops: DataFrame, edges: DataFrame,
                  vertices: DataFrame) -> DataFrame:
    """Fastest travel time for a given table of (origin_name, destination_name) pairs."""
    keyed = pairs.select("origin_name", "destination_name").withColumn(
        "i", F.monotonically_increasing_id()
    )
    return _eta_by_names(keyed, stops, edges, vertices, "i")


def dashboard_default_pair(stops: DataFrame) -> DataFrame:
    """The first and second distinct stop names in code-point order, as one row."""
    first_two = (
        stops.select("stop_name").where(F.col("stop_name").isNotNull()).distinct()
        .orderBy("stop_name").limit(2)
        .withColumn("r", F.row_number().over(Window.orderBy("stop_name")))
    )
    return first_two.agg(
        F.max(F.when(F.col("r") == 1, F.col("stop_name"))).alias("origin_name"),
        F.max(F.when(F.col("r") == 2, F.col("stop_name"))).alias("destination_name"),
        F.count(F.lit(1)).alias("names"),
    ).where(F.col("names") == 2).select("origin_name", "destination_name")


def dashboard_eta_default(stops: DataFrame, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Travel time from the first to the second stop name in sorted order."""
    pair = dashboard_default_pair(stops).withColumn("i", F.lit(0))
    return _eta_by_names(pair, stops, edges, vertices, "i")


def eta_from_busiest_stop(stop_times: DataFrame, edges: DataFrame, vertices: DataFrame,
                          origin: int | None = None) -> DataFrame:
    """Fastest time and fewest stops from the busiest stop (or ``origin``) to every reachable stop."""
    if origin is None:
        start = busiest_stop_ids(stop_times, 1).select(F.col("stop_id").alias("origin"))
    else:
        start = stop_times.sparkSession.range(1).select(F.lit(origin).cast("bigint").alias("origin"))
    reach = reachable_from(edges, start, vertices.select("stop_id"), with_path=False)
    return reach.select("stop_id", "total_sec", "stop_count")


def hub_pairs(stop_times: DataFrame, k: int = DEFAULT_HUBS) -> DataFrame:
    """Every ordered pair of two different stops among the ``k`` busiest.

    Each hub of rank r is paired with the hubs 1..k-1 places after it,
    cyclically: an equi-join on rank over at most ``k`` rows per side.
    """
    hubs = busiest_stop_ids(stop_times, k).select("rank", "stop_id")
    n = hubs.select(F.count(F.lit(1))).scalar()
    offsets = hubs.select(
        F.col("rank").alias("r"), F.col("stop_id").alias("origin"),
        F.explode(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))).alias("j"),
    ).where(F.col("j") <= n - 1)
    with_target = offsets.withColumn("rank", ((F.col("r") - 1 + F.col("j")) % n) + 1)
    return with_target.join(hubs, "rank").select("origin", F.col("stop_id").alias("destination"))


def hub_eta_matrix(stop_times: DataFrame, edges: DataFrame, vertices: DataFrame,
                   k: int = DEFAULT_HUBS) -> DataFrame:
    """Fastest time and fewest stops between every ordered pair of the ``k`` busiest stops."""
    eta = shortest_path_pairs(edges, hub_pairs(stop_times, k), vertices.select("stop_id"),
                              with_path=False)
    return eta.select("origin", "destination", "total_sec", "stop_count")


def district_matrix(stop_areas: DataFrame, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Fastest time and fewest stops between every ordered pair of stops listed in one district.

    Paths may leave the district; a pair without a path keeps its row with nulls.
    """
    listed = stop_areas.select("area_id", "stop_id").distinct()
    pairs = listed.withColumnRenamed("stop_id", "origin").join(
        listed.withColumnRenamed("stop_id", "destination"), "area_id").where("origin <> destination")
    eta = shortest_path_pairs(edges, pairs, vertices.select("stop_id"), with_path=False)
    return eta.select("area_id", "origin", "destination", "total_sec", "stop_count")


def reachability_rate(eta: DataFrame) -> DataFrame:
    """Pairs tried, pairs with a path and their share."""
    return eta.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("total_sec").isNotNull()).alias("reached"),
    ).withColumn("reachability", F.try_divide(F.col("reached").cast("double"), F.col("pairs")))
