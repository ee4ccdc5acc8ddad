"""Update a stored intent table with incremental loads."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelcast.operators.intent_table import count_labels, with_bdeu_estimate
from funnelcast.operators.sessions import complete
from funnelcast.plans.storage import materialize
from funnelcast.schema import SIGNALS
from funnelcast.sources.files import glob_paths, read_document, write_document
from funnelcast.sources.keyed_table import KeyedTable
from funnelcast.sources.tables import SIGNAL_COLUMNS

CATCH_UP_LOADS = 3


class IncrementalIntentTable:
    """Counts per signal combination, with a commit log (the ledger) of the ``loaded_on`` days they cover.

    Each load writes its counts before its ledger entry, and only committed counts are read. A run interrupted between
    the two writes therefore resumes from the last committed load. Probabilities are computed on read, because a single
    new state changes all of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SIGNAL_COLUMNS}, n BIGINT, positives BIGINT, last_loaded_on DATE"
        self._spark = spark
        self._ledger = f"{path}/ledger"
        self._counts = KeyedTable(spark, f"{path}/counts", schema, SIGNALS)

    def merged_days(self) -> set[date]:
        """Return the days covered by all committed loads."""
        num_loads = self._complete_loads()
        return (
            set(
                map(
                    date.fromisoformat,
                    read_document(self._spark, self._entry(num_loads - 1)),
                )
            )
            if num_loads
            else set()
        )

    def merge(self, sessions: DataFrame, days: Iterable[date]) -> None:
        """Merge the sessions for the given full ``days`` as one load. Already merged days are not read or recounted."""
        merged = self.merged_days()
        new_days = sorted(set(days) - merged)
        if not new_days:
            return
        load = self._complete_loads()
        new_sessions = complete(sessions).where(
            f"loaded_on IN ({', '.join(f'DATE {str(day)!r}' for day in new_days)})"
        )
        counts = count_labels(new_sessions, last_loaded_on="max(loaded_on)")
        self._counts.add(counts, load, last_loaded_on="max(last_loaded_on)")
        write_document(
            self._spark, sorted(map(str, merged.union(new_days))), self._entry(load)
        )

    def catch_up(self, sessions: DataFrame, loads: int = CATCH_UP_LOADS) -> None:
        """Backfill all missing days, oldest first, in up to ``loads`` batches."""
        available_days = {
            day for (day,) in sessions.select("loaded_on").distinct().collect()
        }
        days = sorted(available_days - self.merged_days())
        for load in range(loads):
            self.merge(
                sessions,
                days[load * len(days) // loads : (load + 1) * len(days) // loads],
            )

    def read(self) -> DataFrame:
        """Return the table as of the last committed load, equivalent to a full refit on all merged days."""
        return with_bdeu_estimate(
            materialize(self._counts.read(before=self._complete_loads()))
        ).drop("q")

    def _complete_loads(self) -> int:
        return len(glob_paths(self._spark, self._entry("*")))

    def _entry(self, load: int | str) -> str:
        return f"{self._ledger}/load-{load}.json"
