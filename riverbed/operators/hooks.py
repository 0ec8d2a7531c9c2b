"""User hooks: per-record actions and record processors.

Both run on executors, where the data is; nothing is collected to the driver.

* A *record action* is a terminal step with Spark's ``foreach`` writer
  protocol: ``open(partition_id, epoch_id) -> bool``, ``process(row)`` and
  ``close(error)``. The same object serves batch jobs (through
  ``foreachPartition``) and streams (through ``writeStream.foreach``).
* A *record processor* is built by a factory, one instance per task, and
  forwards zero or more output rows per input batch through ``mapInPandas``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators.greetings import PROCESSOR_GREETING
from riverbed.session import ship_package, stream_partitions


class RecordAction(Protocol):
    def open(self, partition_id: int, epoch_id: int) -> bool: ...

    def process(self, row) -> None: ...

    def close(self, error: BaseException | None) -> None: ...


def foreach_record(df: DataFrame, action: RecordAction) -> None:
    """Run ``action`` on every row of a batch DataFrame, inside the tasks.

    A retried task runs the action again on its rows, so an action sees
    every record at least once.
    """

    def run_partition(rows: Iterator) -> None:
        ctx = TaskContext.get()
        partition_id = ctx.partitionId() if ctx else 0
        error = None
        if not action.open(partition_id, 0):
            return
        try:
            for row in rows:
                action.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            action.close(error)

    ship_package(df.sparkSession)
    df.foreachPartition(run_partition)


def foreach_record_stream(
    df: DataFrame,
    action: RecordAction,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that runs ``action`` on every row of each micro-batch."""
    ship_package(df.sparkSession)
    with stream_partitions(df.sparkSession, state_partitions):
        return (
            df.writeStream.foreach(action)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


class FolderRecorder:
    """A record action that appends the rows it sees to Parquet files in a folder.

    Each task attempt writes its own files (flushed every ``flush_rows`` rows),
    so a retried task adds files rather than corrupting any; readers take
    distinct rows. ``folder`` may be any URI that PyArrow can write to
    (a local or mounted path, ``hdfs://``, ``s3://``). ``arrow_schema`` fixes
    the column types written (by default they follow the pandas types).
    """

    def __init__(self, folder: str, columns: list[str], flush_rows: int = 50_000, arrow_schema: pa.Schema | None = None):
        self.folder = folder.rstrip("/")
        self.columns = list(columns)
        self.flush_rows = flush_rows
        self.arrow_schema = arrow_schema

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._rows: list[tuple] = []
        self._tag = f"{epoch_id}-{partition_id}-{uuid.uuid4().hex[:10]}"
        self._parts = 0
        self._fs, self._base = pafs.FileSystem.from_uri(self.folder)
        self._fs.create_dir(self._base, recursive=True)
        return True

    def process(self, row) -> None:
        self._rows.append(tuple(row[c] for c in self.columns))
        if len(self._rows) >= self.flush_rows:
            self._flush()

    def _flush(self) -> None:
        if not self._rows:
            return
        frame = pd.DataFrame.from_records(self._rows, columns=self.columns)
        table = pa.Table.from_pandas(frame, schema=self.arrow_schema, preserve_index=False)
        path = f"{self._base}/part-{self._tag}-{self._parts:05d}.parquet"
        pq.write_table(table, path, filesystem=self._fs)
        self._parts += 1
        self._rows = []

    def close(self, error: BaseException | None) -> None:
        if error is None:
            self._flush()


class RecordProcessor(Protocol):
    def process(self, batch: pd.DataFrame) -> pd.DataFrame | None: ...


def process_records(
    df: DataFrame, factory: Callable[[], RecordProcessor], schema: str
) -> DataFrame:
    """Attach a factory-built processor to a source and return what it forwards.

    Each task builds one processor and passes it the task's rows in Arrow
    batches as pandas frames; ``process`` returns the rows to forward (or
    ``None`` to forward nothing). ``close()`` is called when present. Works on
    batch and streaming DataFrames alike.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = factory()
        try:
            for batch in batches:
                out = processor.process(batch)
                if out is not None and len(out):
                    yield out
        finally:
            close = getattr(processor, "close", None)
            if close is not None:
                close()

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


class GreetingProcessor:
    """Forwards (partition, offset, greeting) for each user-name record.

    Stateless: each greeting depends on its own record only.
    """

    def __init__(self, prefix: str = PROCESSOR_GREETING):
        self.prefix = prefix

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        names = batch["value"].astype(object).where(batch["value"].notna(), "null")
        return pd.DataFrame(
            {
                "partition": batch["partition"],
                "offset": batch["offset"],
                "greeting": self.prefix + names.astype(str),
            }
        )


GREETING_SCHEMA = "partition int, offset bigint, greeting string"
GREETING_ARROW_SCHEMA = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("greeting", pa.string())])
