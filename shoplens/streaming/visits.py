"""Following web visits while they last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.visits import GAP_MS, VISIT, merge_visits, visits_of
from shoplens.operators.web import param, present
from shoplens.sinks.batchlog import BatchLog
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.tracking import tracking_log_parse
from shoplens.streaming.runner import run_until_done


def follow_visits(spark: SparkSession, line_stream: DataFrame, out: str, gap_ms: int = GAP_MS,
                  delay_ms: int = 3_600_000, trigger: str | None = None) -> DataFrame:
    """All visits in a stream of tracking lines, those still open included.

    Open visits are carried from batch to batch. A visit has ended once events
    have come that are later by more than the gap and ``delay_ms``; it is stored
    then and no longer carried. So a batch costs its own events and the open
    visits, however long the stream runs. An event that comes even later is stored
    as a part of its own, and readers merge it with its visit: the result never
    depends on the order of arrival or on where batches end.
    """
    ended, going = BatchLog(spark, f"{out}/ended_visits", VISIT), VersionedTable(spark, f"{out}/open_visits")

    def handle(batch: DataFrame, batch_id: int) -> None:
        visits, before = visits_of(batch, gap_ms), going.read_before(batch_id)
        if before is not None:
            visits = merge_visits(visits.unionByName(before), gap_ms)
        visits = visits.persist()
        newest = visits.agg(F.max("end_ms")).first()[0] or 0
        over = F.col("end_ms") < newest - gap_ms - delay_ms
        ended.write(visits.where(over), batch_id)
        going.write(visits.where(~over), batch_id)
        visits.unpersist()

    page = F.when(param("en") == "e_pv", param("p_url"))
    events = tracking_log_parse(line_stream).where(present("u_ud")).select(
        param("u_ud").alias("visitor"), F.col("server_ms").alias("event_ms"), page.alias("page"))
    run_until_done(events, f"{out}/_checkpoint", handler=handle, output_mode="append", trigger=trigger)
    visits, still = ended.rows().drop("batch_id"), going.read()
    return merge_visits(visits if still is None else visits.unionByName(still), gap_ms)
