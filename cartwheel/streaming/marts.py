"""Marts kept current from the click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.exports import CLICKS
from cartwheel.streaming.ingest import CLICK_STORE_DDL, _append_first_seen, _exists, _run, export_stream, stream_dir

TRAFFIC_DDL = "traffic_source string, total_sessions bigint, total_events bigint, unique_events bigint, event_date date"


def stream_traffic_source_mart(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The daily traffic-source mart, updated for the dates each batch touches.

    New events (first arrival per id) are appended to an event store; the
    mart is then recomputed only for the dates in the batch, however late its
    events arrive, and those date partitions are replaced. The dates come from
    the whole batch, so a batch replayed after a crash still updates the mart
    when its events are already stored.
    """
    state = stream_dir(spark, "traffic_mart", root, warehouse)
    events, mart = f"{state}/events", f"{state}/mart"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumns({"event_id": F.lower("event_id"), "session_id": F.lower("session_id")})
        _append_first_seen(spark, batch, events)
        days = [r[0] for r in batch.where("event_time IS NOT NULL").select(F.to_date("event_time")).distinct().collect()]
        if not days:
            return
        stored = spark.read.schema(CLICK_STORE_DDL).parquet(events).where(F.col("event_date").isin(days))
        rows = (stored.groupBy("event_date", F.coalesce(F.col("traffic_source"), F.lit("Unknown")).alias("traffic_source"))
                .agg(F.count_distinct("session_id").alias("total_sessions"),
                     F.count(F.lit(1)).alias("total_events"),
                     F.count_distinct("event_name").alias("unique_events")))
        (rows.select("traffic_source", "total_sessions", "total_events", "unique_events", "event_date")
         .repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(mart))

    _run(export_stream(spark, root, CLICKS), handle, state)
    if not _exists(spark, mart, TRAFFIC_DDL):
        return spark.createDataFrame([], "event_date date, traffic_source string, total_sessions bigint, "
                                         "total_events bigint, unique_events bigint")
    return spark.read.schema(TRAFFIC_DDL).parquet(mart).select(
        "event_date", "traffic_source", "total_sessions", "total_events", "unique_events")


def _sink(df: DataFrame, path: str, state: str) -> None:
    query = (df.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def stream_event_counts_windowed(spark: SparkSession, root: str, lateness: str = "1 hour",
                                 warehouse: str | None = None) -> DataFrame:
    """Ten-minute event counts per traffic source, emitted once a window closes.

    A window closes when the watermark (latest event time minus
    ``lateness``) passes its end; events later than that are dropped by
    design. The state is one count per open window and source.
    """
    state = stream_dir(spark, "event_counts_10m", root, warehouse)
    out = f"{state}/counts"
    # Watermarks work on zoned timestamps; the export's times carry no zone.
    events = (export_stream(spark, root, CLICKS).where(F.col("event_time").isNotNull())
              .withColumn("event_time", F.col("event_time").cast("timestamp")))
    counts = (events.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "10 minutes").alias("w"),
                       F.coalesce(F.col("traffic_source"), F.lit("Unknown")).alias("traffic_source"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "traffic_source", "events"))
    _sink(counts, out, state)
    return spark.read.parquet(out)


def stream_session_windows(spark: SparkSession, root: str, gap: str = "30 minutes", lateness: str = "1 hour",
                           warehouse: str | None = None) -> DataFrame:
    """Sessionise clicks per session id by 30-minute inactivity gaps; emit closed sessions."""
    state = stream_dir(spark, "session_windows", root, warehouse)
    out = f"{state}/sessions"
    events = (export_stream(spark, root, CLICKS)
              .where(F.col("event_time").isNotNull() & F.col("session_id").isNotNull())
              .withColumn("session_id", F.lower("session_id"))
              .withColumn("event_time", F.col("event_time").cast("timestamp")))
    sessions = (events.withWatermark("event_time", lateness)
                .groupBy("session_id", F.session_window("event_time", gap).alias("w"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("event_name") == "BOOKING").alias("bookings"))
                .select("session_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "events", "bookings"))
    _sink(sessions, out, state)
    return spark.read.parquet(out)
