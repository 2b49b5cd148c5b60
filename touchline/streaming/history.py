"""The full history of a stream, stored so that each micro-batch scans only a small part of it.

Rows are stored in runs sorted by key, with size-tiered compaction: each batch writes one run, and four runs in the
same tier are merged into one. Each tier therefore holds at most three runs, a row is rewritten once per tier, and
lookups skip the parts of a run whose keys are out of range.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.sources.store import Store

_RUNS_PER_MERGE = 4


def get_active_runs(num_batches: int) -> set[int]:
    """Return the batch IDs of the runs that together contain all rows from the first ``num_batches`` batches."""
    run_ids, run_size = set(), 1
    while num_batches:
        if num_batches % (run_size * _RUNS_PER_MERGE):
            run_ids.add(num_batches - 1)
            num_batches -= run_size
        else:
            run_size *= _RUNS_PER_MERGE
    return run_ids


@dataclass(frozen=True)
class HistoryTable:
    """A table of sorted runs, saved as ``name`` in a store versioned by micro-batch ID."""

    store: Store
    name: str
    schema: StructType
    keys: Sequence[str]

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows from all batches before ``batch_id``."""
        return self.store.appended(self.name, self.schema, get_active_runs(batch_id))

    def run_for(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Build the sorted run to commit for a batch, merging its rows with any runs due for compaction."""
        to_compact = self.store.appended(
            self.name,
            self.schema,
            get_active_runs(batch_id) - get_active_runs(batch_id + 1),
        )
        if not to_compact.inputFiles():
            return df.sortWithinPartitions(*self.keys)
        return (
            df.unionByName(to_compact)
            .repartitionByRange(*self.keys, *df.columns)
            .sortWithinPartitions(*self.keys)
        )

    def superseded(self) -> list[str]:
        """Return the directories of runs that were replaced by compaction and are no longer read."""
        versions = self.store.versions()
        return self.store.paths(self.name, versions - get_active_runs(len(versions)))
