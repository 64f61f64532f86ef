"""Replay a table as incremental file loads to backfill or test a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from sluiceway.sources.storage import Storage
from sluiceway.sources.tables import stream_files

NUM_LOADS = 3


def compute_load_boundaries(
    rows: DataFrame, time_col: str, loads: int = NUM_LOADS
) -> list[int]:
    """Return ``time_col`` boundaries in epoch microseconds for ``loads`` loads of similar row count."""
    quantiles = [i / loads for i in range(1, loads)]
    boundaries = rows.agg(
        percentile_approx(unix_micros(time_col), quantiles, 100)
    ).first()[0]
    return boundaries or [0] * len(quantiles)


class Replay:
    """A table split into loads and staged in a new ``folder`` for delivery to its ``inbox``.

    Load ``n`` holds the rows whose ``time_col`` is at or after exactly ``n`` of the ``boundaries``.
    Loads are written as Parquet, or as text files of ``text_col`` if it is given.
    """

    def __init__(
        self,
        rows: DataFrame,
        time_col: str,
        boundaries: Sequence[int],
        folder: str,
        text_col: str | None = None,
    ):
        self.inbox = f"{folder}/inbox"
        self.checkpoint = f"{folder}/checkpoint"
        self.loads = range(len(boundaries) + 1)
        self._rows = rows
        self._staged = f"{folder}/staged"
        self._storage = Storage(rows.sparkSession, folder)
        load_sql = " + ".join(
            [
                "0",
                *(f"int(unix_micros({time_col}) >= {bound}L)" for bound in boundaries),
            ]
        )
        writer = rows.selectExpr(
            text_col or "*", f"{load_sql} AS load"
        ).write.partitionBy("load")
        writer.format("text" if text_col else "parquet").save(self._staged)
        self._storage.make_folder(self.inbox)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the Parquet loads delivered to the inbox."""
        return stream_files(
            self._rows.sparkSession, self.inbox, self._rows.schema.toDDL()
        )

    def deliver(self, load: int) -> None:
        """Move all files of one load into the inbox with a single rename."""
        staged_path = f"{self._staged}/load={load}"
        if self._storage.exists(staged_path):
            self._storage.rename(staged_path, f"{self.inbox}/load-{load}")


def run_per_load(
    start_query: Callable[[str], StreamingQuery], *replays: Replay
) -> None:
    """After delivering each load, call ``start_query(checkpoint)`` and await termination."""
    for load in replays[0].loads:
        for replay in replays:
            replay.deliver(load)
        start_query(replays[0].checkpoint).awaitTermination()
