"""The per-batch callback of stored stream outputs (``DataStreamWriter.foreachBatch``)."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from roadpulse.sinks.status import record_status
from roadpulse.sinks.tables import with_storage_id, write_batch

ON_ERROR = ("raise", "continue")


@dataclass(frozen=True)
class Destination:
    """A place outside Spark's own tables, written through a connector such as that of a document database.

    ``keys`` names the columns by which stored rows are replaced; without them rows are only added.
    ``key_option`` is the connector's option that takes these columns, and ``replace_options`` are those
    that make it replace instead of add.
    """

    fmt: str
    options: dict[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()
    key_option: str = "idFieldList"
    replace_options: dict[str, str] = field(default_factory=lambda: {"operationType": "replace", "upsertDocument": "true"})

    def write_options(self) -> dict[str, str]:
        if not self.keys:
            return dict(self.options)
        return {**self.options, **self.replace_options, self.key_option: ",".join(self.keys)}

    def write(self, rows: DataFrame) -> None:
        rows.write.format(self.fmt).options(**self.write_options()).mode("append").save()


def query_id(batch: DataFrame) -> str:
    """The identity that a stream keeps in its checkpoint; empty outside a stream."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def batch_writer(
    location: str | Destination,
    collection: str,
    status_location: str | None = None,
    storage_ids: bool = False,
    on_error: str = "raise",
    clock: Callable[[], float] = time.time,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """Build the ``foreachBatch`` function that stores one output.

    Every micro-batch goes to its own batch folder (see ``roadpulse.sinks.tables``), so the
    same function serves append outputs and keyed-upsert outputs; the read side decides which. With a
    ``Destination`` the batch goes to a connector instead, which adds a retried batch again unless it has keys.
    ``prepare`` changes each batch before it is stored.
    The outcome of each batch is recorded under ``status_location``. A failed write is
    re-raised by default, which stops the query before its offsets are committed, so the batch
    is retried on restart; ``on_error="continue"`` records the error and moves on.
    The batch is then drained so a stateful query still commits its state; its rows are lost,
    as the policy says. Batches are numbered per checkpoint, so each is stored under the identity of its query.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            rows = prepare(batch) if prepare else batch
            rows = with_storage_id(rows, batch_id, int(clock())) if storage_ids else rows
            if isinstance(location, Destination):
                location.write(rows)
            else:
                write_batch(rows, location, batch_id, writer=query_id(batch))
        except Exception as err:
            if status_location:
                record_status(spark, status_location, collection, batch_id, False, f"{type(err).__name__}: {err}")
            if on_error == "raise":
                raise
            # A stateful query commits its state only once every partition of the batch has
            # been processed, so drain the batch without storing it and move on.
            batch.write.format("noop").mode("overwrite").save()
            return
        if status_location:
            record_status(spark, status_location, collection, batch_id, True)

    return write
