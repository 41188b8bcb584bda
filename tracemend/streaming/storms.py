"""Detect retry storms: an account repeatedly sending the same error in quick succession."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tracemend.functions.clock import MINUTE
from tracemend.shipping import ship_package
from tracemend.sources.folders import Folder
from tracemend.sources.tables import AppendTable
from tracemend.streaming.job import Batch, StreamJob

_RUN_FIELDS = (
    "account_id",
    "error_hash",
    "start_us",
    "end_us",
    "first_offset",
    "requests",
    "seen_ms",
)
_ACCOUNT, _ERROR, _START, _END, _FIRST_OFFSET, _REQUESTS, _SEEN = range(
    len(_RUN_FIELDS)
)
_MERGE_FUNCTIONS = (
    np.minimum,
    np.minimum,
    np.minimum,
    np.maximum,
    np.minimum,
    np.add,
    np.maximum,
)
_RUN_SCHEMA = ", ".join(f"{name} bigint" for name in _RUN_FIELDS)
_STATE_SCHEMA = f"runs array<struct<{_RUN_SCHEMA}>>"


class RetryStormDetector(StreamJob):
    """Detects accounts sending the same error at least ``min_requests`` times in quick succession.

    Requests are sessionized into runs by account and error, split at gaps longer than ``gap_us``.
    Event times come from client clocks, so one client's timestamps never close another's run. A
    run is evicted from state when its key has an event more than ``gap_us + lateness_us`` after
    the run's end, or when it has received no rows for ``idle``. If it qualifies as a storm, it is
    then appended to ``finished``. Late rows are never dropped: at worst they start a new run.

    Open runs are hashed into ``buckets`` state groups. This count must not change across restarts.
    """

    interval = "1 minute"
    keeps_state = True

    def __init__(
        self,
        requests: DataFrame,
        folder: Folder,
        *,
        gap_us: int = 2 * MINUTE,
        min_requests: int = 5,
        lateness_us: int = 10 * MINUTE,
        idle: str = "12 minutes",
        buckets: int = 512,
    ):
        super().__init__(folder / "checkpoint")
        self.finished = AppendTable(folder / "storms")
        self._requests = requests
        self._runs = _RunProcessor(gap_us, lateness_us)
        self._min_requests = min_requests
        self._idle = idle
        self._buckets = buckets

    def stream(self) -> DataFrame:
        ship_package(self.checkpoint.spark)
        sent_us = F.unix_micros("sent_at")
        arrival_ms = F.unix_millis(F.current_timestamp())
        initial_count = F.lit(1).cast("bigint")
        requests = self._requests.dropna(
            subset=["account_id", "sent_at", "error"]
        ).select(
            "account_id",
            F.xxhash64("error"),
            sent_us,
            sent_us,
            "request_offset",
            initial_count,
            arrival_ms,
        )
        # Pre-aggregate requests into runs within each task to reduce skew on a storm's bucket.
        partial_runs = requests.toDF(*_RUN_FIELDS).mapInPandas(
            self._runs.fold, _RUN_SCHEMA
        )
        bucket = F.pmod(F.xxhash64("account_id", "error_hash"), F.lit(self._buckets))
        return self._storms(
            partial_runs.withColumns(
                {"bucket": bucket, "seen_at": F.timestamp_millis("seen_ms")}
            )
            .withWatermark("seen_at", self._idle)
            .groupBy("bucket")
            .applyInPandasWithState(
                self._runs.advance,
                _RUN_SCHEMA,
                _STATE_SCHEMA,
                self.output_mode,
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def write(self, batch: Batch) -> bool:
        return self.finished.append(batch.rows, batch.name)

    def ongoing(self) -> DataFrame:
        """Return the storms still open after the last batch, read from the state store."""
        return self._storms(self.saved_groups(_STATE_SCHEMA).select(F.inline("runs")))

    def _storms(self, runs: DataFrame) -> DataFrame:
        return runs.where(F.col("requests") >= self._min_requests).select(
            "first_offset",
            "account_id",
            F.timestamp_micros("start_us").alias("started_at"),
            F.timestamp_micros("end_us").alias("ended_at"),
            "requests",
        )


@dataclass(frozen=True)
class _RunProcessor:
    """Executor-side sessionization on arrays with one row per run and ``_RUN_FIELDS`` columns."""

    gap_us: int
    lateness_us: int

    def fold(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(self._merge(batch.to_numpy()), columns=_RUN_FIELDS)

    def advance(
        self, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge new runs into a bucket's state and yield the runs that have closed."""
        saved_runs = np.array(state.get[0] if state.exists else [], np.int64).reshape(
            -1, len(_RUN_FIELDS)
        )
        new_runs = [
            batch[list(_RUN_FIELDS)].dropna().to_numpy(np.int64) for batch in batches
        ]
        runs = self._merge(np.concatenate([saved_runs, *new_runs]))
        key_ids = np.unique(runs[:, [_ACCOUNT, _ERROR]], axis=0, return_inverse=True)[1]
        latest_end_us = runs[np.searchsorted(key_ids, key_ids, "right") - 1, _END]
        is_expired = latest_end_us - runs[:, _END] > self.gap_us + self.lateness_us
        is_closed = is_expired | (runs[:, _SEEN] < state.getCurrentWatermarkMs())
        if is_closed.all():
            state.remove()
        else:
            state.update((list(map(tuple, runs[~is_closed].tolist())),))
            state.setTimeoutTimestamp(int(runs[~is_closed, _SEEN].min()))
        if is_closed.any():
            yield pd.DataFrame(runs[is_closed], columns=_RUN_FIELDS)

    def _merge(self, runs: np.ndarray) -> np.ndarray:
        """Sort the runs and merge those with the same key that are at most ``gap_us`` apart.

        Start and end times are sorted independently within each key. A new run begins wherever a
        start is more than ``gap_us`` after the preceding end.
        """
        sort_keys = (runs[:, _ERROR], runs[:, _ACCOUNT])
        end_times = runs[np.lexsort((runs[:, _END], *sort_keys)), _END]
        runs = runs[np.lexsort((runs[:, _START], *sort_keys))]
        is_run_start = np.ones(len(runs), bool)
        is_run_start[1:] = (runs[1:, :_START] != runs[:-1, :_START]).any(axis=1)
        is_run_start[1:] |= runs[1:, _START] - end_times[:-1] > self.gap_us
        start_indices = np.flatnonzero(is_run_start)
        merged = [
            ufunc.reduceat(col, start_indices)
            for ufunc, col in zip(_MERGE_FUNCTIONS, runs.T)
        ]
        return np.column_stack(merged)
