"""Streaming jobs for route requests. Requests are deduplicated no matter how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from homeward.functions.clock import MICROS_PER_SECOND, hour_start
from homeward.operators.side_by_side import build_route_trees
from homeward.runtime.lineage import frees_tables, store
from homeward.runtime.skew import apply_bloom_filter, skew_join, with_keys
from homeward.sources.tables import ROUTE_REQUESTS
from homeward.sources.versioned import CompactingTable, VersionedTable
from homeward.streaming.job import StreamJob, deduplicate_stream

LATE_AFTER_SECONDS = 600
ROUTES_SCHEMA = "origin long, target long, dist double, next_hop long"
RESPONSES_SCHEMA = f"request_id long, {ROUTES_SCHEMA}, part string"


class RouteLookupJob(StreamJob):
    """Joins requests to precomputed routes. Unmatched requests go to a side output."""

    schema = ROUTE_REQUESTS
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._routes = VersionedTable(spark, f"{path}/routes", ROUTES_SCHEMA)
        self._replies = CompactingTable(
            spark, f"{path}/replies", RESPONSES_SCHEMA, partition_by=["part"]
        )

    def store_routes(self, edges_df: DataFrame, targets_df: DataFrame) -> None:
        """Compute routes to all targets and write them as the lookup table for subsequent batches.

        The table is globally sorted by origin, so that a batch reads only the Parquet pages containing its origins.
        """

        def write_routes(trees_df: DataFrame) -> DataFrame:
            self._routes.write(trees_df.withColumnRenamed("node", "origin"))
            return self._routes.read()

        build_route_trees(edges_df, targets_df, write_routes, in_order=True)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if not self._routes.versions():
            raise FileNotFoundError(
                f"store the routes under {self.path} before starting the stream"
            )
        return deduplicate_stream(stream_df.select("request_id", "origin", "target"))

    @frees_tables
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = store(batch_df)
        join_keys = ["origin", "target"]
        routes_df = apply_bloom_filter(
            self._routes.read(),
            requests_df.select(*[col(key).cast("long") for key in join_keys]),
        )
        responses_df = skew_join(
            requests_df,
            with_keys(routes_df, "origin", requests_df.select("origin")),
            join_keys,
            "left",
        )
        self._replies.upsert(
            responses_df.selectExpr(
                "*", "IF(dist IS NULL, 'unanswered', 'answers') AS part"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._replies.read().filter("part = 'answers'").drop("part")

    def unanswered(self) -> DataFrame:
        return (
            self._replies.read()
            .filter("part = 'unanswered'")
            .select("request_id", "origin", "target")
        )


class TargetDemand(StreamJob):
    """Counts requests per UTC hour and target. A late request updates the count for its event-time hour."""

    schema = ROUTE_REQUESTS
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        output_schema = (
            "hour_start timestamp, target long, requests long, late_requests long"
        )
        self._counts = CompactingTable(
            spark, f"{path}/counts", output_schema, _sum_request_counts
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("arrived_at") - unix_micros("requested_at")
        requests_df = stream_df.dropna(subset=["target", "requested_at"]).select(
            "request_id",
            hour_start("requested_at").alias("hour_start"),
            "target",
            (delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND)
            .cast("long")
            .alias("late_requests"),
        )
        return deduplicate_stream(requests_df).withColumn("requests", lit(1))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(_sum_request_counts(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


def _sum_request_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "target").agg(
        F.sum("requests").alias("requests"),
        F.sum("late_requests").alias("late_requests"),
    )
