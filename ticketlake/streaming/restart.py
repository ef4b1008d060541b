"""Stop-and-restart run of the streaming sync over the given tables.

The landed pages are split by landing time: the earlier half is landed first and the stream is
stopped while it works through it; it is restarted from its checkpoint, then the later half is
landed and the stream is restarted once more.  The final tables must equal an uninterrupted
batch sync.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.plans.inputs import SyncInputs
from ticketlake.sinks.landing import land_pages
from ticketlake.sinks.versioned import list_dir, scratch_path
from ticketlake.streaming.sync_stream import StreamingSync, run_available, start

# The earlier half is read in about this many micro-batches, of a few files at least.
BATCHES = 4
LEAST_FILES = 5


def files_per_trigger(spark: SparkSession, landing: str) -> int:
    """Files per micro-batch: a share of the landing's runs, so that more runs don't make more micro-batches."""
    return max(LEAST_FILES, -(-len(list_dir(spark, landing)) // BATCHES))


def stop_after_first_batch(sync: StreamingSync, landing: str, files: int, timeout_s: float = 600.0) -> None:
    """Start the stream and stop it as soon as one micro-batch has completed; the stop may fall
    in the middle of the next micro-batch, which the restart must then redo."""
    q = start(sync, landing, files, processing_time="0 seconds")
    deadline = time.time() + timeout_s
    try:
        while time.time() < deadline and q.isActive:
            p = q.lastProgress
            if p is not None and p.get("batchId", -1) >= 0 and p.get("numInputRows", 0) > 0:
                break
            time.sleep(0.2)
    finally:
        q.stop()


def restarted_sync(spark: SparkSession, sf_dir: str) -> StreamingSync:
    inp = SyncInputs(spark, sf_dir)
    work = scratch_path(spark, "stream-restart")
    landing = f"{work}/landing"
    cut = inp.pages.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    land_pages(spark, inp.pages.where(F.col("landed_at") <= F.lit(cut)), landing, folder_per_run=False)
    s = StreamingSync(spark, inp.runs, inp.ticket_store, inp.employee_store, f"{work}/state")
    files = files_per_trigger(spark, landing)
    stop_after_first_batch(s, landing, files)
    run_available(s, landing, files)
    land_pages(spark, inp.pages.where(F.col("landed_at") > F.lit(cut)), landing, folder_per_run=False)
    run_available(s, landing)
    return s


def stream_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    return restarted_sync(spark, sf_dir).ticket_table()
