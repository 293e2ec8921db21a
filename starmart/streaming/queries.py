"""Streaming queries over arriving log files.

Every query reads the log as a file stream, keeps its progress in a checkpoint folder and
writes through an idempotent sink (``starmart.streaming.sinks``). Running a query again
with the same checkpoint resumes after the last committed batch. ``trigger_once=True``
processes what has arrived, in batches of ``files_per_batch`` files, and stops. Every batch
costs some time of its own, so give a size, such as "1g", where many files arrive at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.pipeline import append_events
from starmart.plans.warehouse import Warehouse


def _start(stream: DataFrame, checkpoint: str, fn=None, trigger_once: bool = True, path: str | None = None, mode: str = "append") -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    if fn is not None:
        return w.foreachBatch(fn).start()
    return w.format("parquet").start(path)


# Ids reserved for a batch of files: far fewer than for a whole load, as there are many batches.
BATCH_ID_WIDTH = 1 << 38


def run_to_end(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def checkpoint_dir(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)
