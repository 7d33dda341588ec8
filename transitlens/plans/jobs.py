"""The batch jobs: audit, warehouse build, crowding risk, graph build, dashboard figures.

Jobs run in that order on one feed. Each stores its outputs under a
:class:`Layout` (a warehouse folder of Parquet tables and an export folder of
CSV files), replacing earlier outputs, and later jobs read what the build
stored rather than the raw feed. A rerun, also after a stop part way, starts
again and replaces everything, so all outputs always come from one input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import activity, cleaning, crowding, dimensions, graph, quality, regions, routing, walking
from transitlens.operators.stops import busiest_stop_ids
from transitlens.plans.common import model, read_feed
from transitlens.schema import DIM_ROUTES, DIM_STOPS, GRAPH_EDGES, ROUTE_RISK, WAREHOUSE_SCHEMAS
from transitlens.session import feed_workspace, written
from transitlens.sources import exports, slots, warehouse
from transitlens.sources.feed import Feed

log = logging.getLogger(__name__)

RISK_TABLE = "route_crowding_risk"
EDGE_TABLE = "stop_graph_edges"
NODE_TABLE = "stop_graph_nodes"
AUDIT_TABLE = "feed_audit"


# The feed tables that the star schema is built from.
STAR_SOURCES = ("stops", "routes", "calendar", "trips", "stop_times")
CLEAN_SOURCES = ("stops", "routes", "trips", "stop_times", "calendar", "calendar_dates")


@dataclass(frozen=True)
class Layout:
    """Where a feed's jobs store their outputs."""

    warehouse: str
    exports: str

    @classmethod
    def under(cls, root: str) -> Layout:
        root = root.rstrip("/")
        return cls(f"{root}/warehouse", f"{root}/exports")

    def export(self, name: str) -> str:
        return f"{self.exports}/{name}"


@dataclass
class CrowdingReport:
    """The stored route risk table with the figures the scoring job reports."""

    risk: DataFrame
    top: DataFrame
    median_wait: DataFrame
    peak: DataFrame
    headway_rows: int


@dataclass
class GraphBuildReport:
    """Sizes of the stored graph and the demonstration travel-time answer."""

    summary: DataFrame
    demo: DataFrame


def run_feed_audit(feed: Feed, layout: Layout) -> DataFrame:
    """Store the audit report and return it; findings never stop the run."""
    path = warehouse.table_path(layout.warehouse, AUDIT_TABLE)
    quality.feed_audit(feed).write.mode("overwrite").parquet(path)
    return feed.tables[feed.names()[0]].sparkSession.read.parquet(path)


def export_dimensions(dim_stops: DataFrame, dim_routes: DataFrame, layout: Layout) -> DataFrame:
    """Write the stop and route dimensions as CSV; rows written per export."""
    spark = dim_stops.sparkSession
    exports.write_export(dim_stops, layout.export("dim_stops"))
    exports.write_export(dim_routes, layout.export("dim_routes"))
    parts = [
        exports.read_export(spark, layout.export(name), cols)
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("table_name"), "rows_written")
        for name, cols in (("dim_stops", DIM_STOPS), ("dim_routes", DIM_ROUTES))
    ]
    return parts[0].unionByName(parts[1])


def build_star_schema(feed: Feed, layout: Layout) -> DataFrame:
    """Store the five star-schema tables and export two dimensions; stored row counts.

    The audit does not filter the build: repeats, orphans, nulls and bad times
    pass through, so each table has the row count of its source table.
    """
    spark = feed["stop_times"].sparkSession
    tables = {
        "dim_stops": dimensions.dim_stops(feed["stops"]),
        "dim_routes": dimensions.dim_routes(feed["routes"]),
        "dim_calendar": dimensions.dim_calendar(feed["calendar"]),
        "dim_trips": dimensions.dim_trips(feed["trips"]),
        "fact_stop_times": dimensions.fact_stop_times(feed["stop_times"]),
    }
    warehouse.store_tables(tables, layout.warehouse)
    stored = warehouse.read_warehouse(spark, layout.warehouse)
    export_dimensions(stored["dim_stops"], stored["dim_routes"], layout).collect()
    return warehouse_counts(spark, layout)


def warehouse_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row counts of the stored star-schema tables."""
    return warehouse.table_counts(spark, layout.warehouse, list(WAREHOUSE_SCHEMAS))


def crowding_risk_report(spark: SparkSession, layout: Layout, top_n: int = 10) -> CrowdingReport:
    """Score routes from the stored warehouse and store the ranked table by rank.

    The table is stored as Parquet and exported as CSV, each replacing an earlier
    one; the returned frames read the stored table back.
    """
    wh = warehouse.read_warehouse(spark, layout.warehouse)
    # Pairing the calls reads them twice, and so do reports on the run.
    peak = written(crowding.peak_stop_times(wh["fact_stop_times"], wh["dim_trips"], wh["dim_routes"]))
    seen = Observation()
    headways = crowding.headways(peak).observe(seen, F.count(F.lit(1)).alias("rows"))
    risk = crowding.route_risk(crowding.route_headway_stats(headways))
    path = warehouse.table_path(layout.warehouse, RISK_TABLE)
    risk.orderBy("risk_rank").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).select(*[c for c, _ in ROUTE_RISK])
    exports.write_export(stored.orderBy("risk_rank"), layout.export(RISK_TABLE))
    report = CrowdingReport(
        risk=stored,
        top=crowding.top_risk_routes(stored, top_n),
        median_wait=crowding.network_median_wait(stored),
        peak=peak,
        headway_rows=seen.get["rows"],
    )
    for row in report.top.collect():
        log.info("risk rank %s: %s", row["risk_rank"], row.asDict())
    for row in report.median_wait.collect():
        log.info("routes scored: %s, median peak wait: %s min", row["routes"], row["median_wait_min"])
    return report


def eta_graph_build(spark: SparkSession, layout: Layout, seed: int = routing.DEFAULT_SEED) -> GraphBuildReport:
    """Build the stop graph from the stored timetable, store edges and nodes, run the demo.

    The edge list (source, target, weight in seconds) and the node list (a copy
    of the stop dimension) are stored as Parquet and exported as CSV.
    """
    wh = warehouse.read_warehouse(spark, layout.warehouse)
    hops = graph.stop_hops(wh["fact_stop_times"])
    edges_path = warehouse.table_path(layout.warehouse, EDGE_TABLE)
    nodes_path = warehouse.table_path(layout.warehouse, NODE_TABLE)
    found = written(graph.graph_edges(hops))
    found.select(*[c for c, _ in GRAPH_EDGES]).write.mode("overwrite").parquet(edges_path)
    wh["dim_stops"].write.mode("overwrite").parquet(nodes_path)
    edges = spark.read.parquet(edges_path)
    nodes = spark.read.parquet(nodes_path)
    exports.write_export(edges, layout.export(EDGE_TABLE))
    exports.write_export(nodes, layout.export(NODE_TABLE))
    vertices = graph.graph_vertices(nodes, edges)
    summary = found.agg(F.coalesce(F.sum("observations"), F.lit(0)).alias("hops")).select(
        "hops",
        edges.select(F.count(F.lit(1))).scalar().alias("edges"),
        vertices.select(F.count(F.lit(1))).scalar().alias("nodes"),
    )
    demo = routing.eta_demo(nodes, edges, vertices, seed).checkpoint(eager=True)
    for row in demo.collect():
        log.info("demonstration query: %s", row.asDict())
    return GraphBuildReport(summary=summary, demo=demo)


def transfer_graph_build(stops: DataFrame, edges: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the stop graph with short walks added, and how many sampled stop pairs have a path with and without them.

    The returned edges are a copy, so they stay readable after a rerun replaces the stored ones.
    """
    spark = edges.sparkSession
    extended = written(walking.extended_edges(edges, stops))
    pairs = routing.sample_stop_pairs(stops).checkpoint()
    shares = [routing.reachability_rate(routing.eta_pairs(graph_edges, stops, pairs, with_path=False)).withColumn("walks", F.lit(walks))
              for walks, graph_edges in ((False, edges), (True, walking.joined_by_walks(extended, stops)))]
    stored = slots.replace_tables(spark, {"edges": extended, "reachability": shares[0].unionByName(shares[1])}, root)
    for row in stored["reachability"].collect():
        log.info("sampled pairs with a path: %s", row.asDict())
    return stored | {"edges": extended}


def eta_region_build(stop_times: DataFrame, stop_areas: DataFrame, edges: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the fastest times across each planning area, and with their help those from the busiest stop to all others."""
    spark = edges.sparkSession
    parts = regions.Regions(edges, stop_areas)
    times = regions.region_times(parts).checkpoint()
    origin = busiest_stop_ids(stop_times, 1).select(F.col("stop_id").alias("origin"))
    return slots.replace_tables(spark, {"region_times": times, "from_busiest_stop": regions.times_from(parts, times, origin)}, root)


def feed_clean(feed: Feed, root: str) -> DataFrame:
    """Store clean feed tables and the rejected rows of each, all replaced together; rows by table and reason.

    Clean tables keep their names; rejected rows lie in ``quarantine_<table>``
    with their ``reason`` and the number of equal ``rows``.
    """
    parts = cleaning.clean_feed(**{name: feed.stored(name) for name in CLEAN_SOURCES})
    tables = {name: part.clean for name, part in parts.items()}
    tables |= {f"quarantine_{name}": part.quarantine.withColumn("table_name", F.lit(name)) for name, part in parts.items()}
    stored = slots.replace_tables(feed["stops"].sparkSession, tables, root)
    counts = cleaning.clean_counts({n: stored[n] for n in parts}, {n: stored[f"quarantine_{n}"] for n in parts}).checkpoint()
    for row in counts.where("reason <> 'clean'").collect():
        log.warning("rejected rows: %s", row.asDict())
    return counts


def full_feed_refresh(spark: SparkSession, feed_dir: str, layout: Layout) -> DataFrame:
    """Audit, build, score and graph one feed in order; stage row counts of the run."""
    feed = read_feed(spark, feed_dir)
    run_feed_audit(feed, layout).collect()
    build_star_schema(feed, layout).collect()
    risk = crowding_risk_report(spark, layout)
    built = eta_graph_build(spark, layout)
    wh = warehouse.read_warehouse(spark, layout.warehouse)
    edges = spark.read.parquet(warehouse.table_path(layout.warehouse, EDGE_TABLE))
    nodes = spark.read.parquet(warehouse.table_path(layout.warehouse, NODE_TABLE))
    # Headways and hops were counted when they were made.
    counted = built.summary.select(F.explode(F.create_map(
        F.lit("headways"), F.lit(risk.headway_rows).cast("bigint"), F.lit("hops"), F.col("hops"))).alias("stage", "rows"))
    return counted.unionByName(crowding.stage_counts([
        ("fact_rows", wh["fact_stop_times"]),
        ("peak_rows", risk.peak),
        ("routes_scored", risk.risk),
        ("edges", edges),
        ("nodes", graph.graph_vertices(nodes, edges)),
        ("stops", wh["dim_stops"]),
    ]))


def read_dashboard_exports(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The four exports the dashboard reads, by header name with declared types."""
    return {
        "dim_stops": exports.read_export(spark, layout.export("dim_stops"), DIM_STOPS),
        "dim_routes": exports.read_export(spark, layout.export("dim_routes"), DIM_ROUTES),
        RISK_TABLE: exports.read_export(spark, layout.export(RISK_TABLE), ROUTE_RISK),
        EDGE_TABLE: exports.read_export(spark, layout.export(EDGE_TABLE), GRAPH_EDGES),
    }


def dashboard_metrics(spark: SparkSession, layout: Layout) -> DataFrame:
    """Headline dashboard figures computed from the exported files only."""
    files = read_dashboard_exports(spark, layout)
    median = crowding.network_median_wait(files[RISK_TABLE])
    types = activity.route_type_counts(files["dim_routes"])
    size = graph.edge_list_graph(files[EDGE_TABLE])
    parts = [
        files["dim_stops"].agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("stops").alias("metric"), "value"),
        median.select(F.lit("routes_scored").alias("metric"), F.col("routes").cast("double").alias("value")),
        median.select(F.lit("median_wait_min").alias("metric"), F.col("median_wait_min").alias("value")),
        types.select(F.concat(F.lit("routes_"), F.col("Type")).alias("metric"),
                     F.col("Routes").cast("double").alias("value")),
        size.select(F.lit("graph_nodes").alias("metric"), F.col("nodes").cast("double").alias("value")),
        size.select(F.lit("graph_edges").alias("metric"), F.col("edges").cast("double").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exports_reload(spark: SparkSession, layout: Layout) -> DataFrame:
    """Reload the dashboard's four exports and check each equals its stored source."""
    files = read_dashboard_exports(spark, layout)
    wh = warehouse.read_warehouse(spark, layout.warehouse)
    sources = {
        "dim_stops": wh["dim_stops"],
        "dim_routes": wh["dim_routes"],
        RISK_TABLE: spark.read.parquet(warehouse.table_path(layout.warehouse, RISK_TABLE)),
        EDGE_TABLE: spark.read.parquet(warehouse.table_path(layout.warehouse, EDGE_TABLE)),
    }
    parts = [
        exports.same_rows(df, sources[name]).select(F.lit(name).alias("table_name"), "rows", "same")
        for name, df in files.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------ (spark, feed_dir) queries

def _layout(spark: SparkSession, feed_dir: str, job: str) -> Layout:
    return Layout.under(feed_workspace(spark, feed_dir, job))


def _settled(df: DataFrame) -> DataFrame:
    """The result checkpointed, so it stays readable after a rerun replaces the stored tables."""
    return df.checkpoint(eager=True)


def star_schema_build_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and store the star schema of the feed; stored row counts."""
    return _settled(build_star_schema(read_feed(spark, feed_dir, STAR_SOURCES), _layout(spark, feed_dir, "star_schema_build")))


def warehouse_counts_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the warehouse, then count the stored tables."""
    layout = _layout(spark, feed_dir, "warehouse_counts")
    build_star_schema(read_feed(spark, feed_dir, STAR_SOURCES), layout).collect()
    return _settled(warehouse_counts(spark, layout))


def dim_csv_export_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the stop and route dimensions as CSV; rows written."""
    feed = read_feed(spark, feed_dir, ("stops", "routes"))
    layout = _layout(spark, feed_dir, "dim_csv_export")
    return _settled(
        export_dimensions(dimensions.dim_stops(feed["stops"]), dimensions.dim_routes(feed["routes"]), layout)
    )


def crowding_risk_report_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the warehouse, then score, store and report route crowding risk."""
    layout = _layout(spark, feed_dir, "crowding_risk_report")
    build_star_schema(read_feed(spark, feed_dir, STAR_SOURCES), layout).collect()
    return _settled(crowding_risk_report(spark, layout).risk)


def eta_graph_build_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the warehouse, then store the stop graph and run the demo; graph sizes."""
    layout = _layout(spark, feed_dir, "eta_graph_build")
    build_star_schema(read_feed(spark, feed_dir, STAR_SOURCES), layout).collect()
    return _settled(eta_graph_build(spark, layout).summary)


def full_feed_refresh_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run every job on the feed in order; stage row counts."""
    return _settled(full_feed_refresh(spark, feed_dir, _layout(spark, feed_dir, "full_feed_refresh")))


def dashboard_metrics_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh the feed's outputs, then compute the dashboard figures from the exports."""
    layout = _layout(spark, feed_dir, "dashboard_metrics")
    full_feed_refresh(spark, feed_dir, layout).collect()
    return _settled(dashboard_metrics(spark, layout))


def exports_reload_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh the feed's outputs, then reload and check the four dashboard exports."""
    layout = _layout(spark, feed_dir, "exports_reload")
    full_feed_refresh(spark, feed_dir, layout).collect()
    return _settled(exports_reload(spark, layout))


def edge_list_graph_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and store the graph, then size it from the stored edge list alone."""
    layout = _layout(spark, feed_dir, "edge_list_graph")
    build_star_schema(read_feed(spark, feed_dir, STAR_SOURCES), layout).collect()
    eta_graph_build(spark, layout)
    edges = exports.read_export(spark, layout.export(EDGE_TABLE), GRAPH_EDGES)
    return _settled(graph.edge_list_graph(edges))


def transfer_graph_build_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and store the stop graph with short walks; its edges."""
    m = model(spark, feed_dir)
    return transfer_graph_build(m.feed["stops"], m.edges, feed_workspace(spark, feed_dir, "transfer_graph_build"))["edges"]


def eta_region_build_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store travel times across planning areas; one row for each pair of border stops."""
    m = model(spark, feed_dir)
    root = feed_workspace(spark, feed_dir, "eta_region_build")
    return _settled(eta_region_build(m.feed["stop_times"], m.feed["stop_areas"], m.edges, root)["region_times"])


def feed_clean_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store clean tables and a quarantine; rows by table and reason."""
    return feed_clean(read_feed(spark, feed_dir, CLEAN_SOURCES), feed_workspace(spark, feed_dir, "feed_clean"))


def fact_stop_times_stream_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the fact table from the feed's stop-time files as a stream; the stored rows.

    Output and checkpoint live in the feed's workspace, so a rerun reads only files
    that were added or replaced since.
    """
    from transitlens.streaming.fact_stream import follow_stop_times

    root = feed_workspace(spark, feed_dir, "fact_stop_times_stream")
    return follow_stop_times(
        spark, f"{feed_dir.rstrip('/')}/stop_times*.parquet", f"{root}/followed_facts", f"{root}/_followed_checkpoint"
    )
