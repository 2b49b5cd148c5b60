"""Training rows cached on the executors as NumPy blocks, for iterative learners that make hundreds of passes.

The blocks are stored in an RDD in their working format, so a pass needs no query planning or row conversion.
Results are aggregated on the executors unless they are small enough to collect directly.

The rows are cached once, regardless of the number of training sets and learners, and are never rewritten. Learner
state, such as margins or weights, is kept in a separate cached RDD. A learner is a generator that yields a
``Request`` for each pass and receives the result, which lets several learners share the same pass.
"""

import gc
import io
import math
import pickle
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from types import FunctionType
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame

from touchline.functions.arrays import coalesce_batches
from touchline.functions.parcels import from_parcel, to_parcel
from touchline.runtime import get_checkpoint_dir

# Trade-off: persisting the states rewrites their cache, but unpersisted steps are recomputed on every later pass.
_STEPS_PER_UPDATE = 4
# At most this many updates are recomputed after an executor is lost.
_UPDATES_PER_CHECKPOINT = 8
# Approximate maximum number of partial results merged by one process.
_FAN_IN = 32
# Partial results up to this total size are collected directly, which saves a shuffle stage.
_MAX_COLLECT_BYTES = 2**19
# Tasks create far fewer objects than this. Higher counts come from imported modules, which live until process exit.
_GC_FREEZE_THRESHOLD = 20_000

Step = Callable[[Any, Any], Any]


class Request(NamedTuple):
    """One pass: optionally update the state with ``step(block, state)``, then aggregate ``measure(block, state)``.

    The initial state is None. ``size`` is the approximate result size in bytes and must not grow with the row count.
    If ``finish`` is set, the learner receives only ``finish(sum)``, so a sum computed on the executors stays there.
    """

    measure: Callable[[Any, Any], Any]
    add: Callable[[Any, Any], Any]
    step: Step | None = None
    size: int = 0
    finish: Callable[[Any], Any] | None = None


Learner = Generator[Request, Any, Any]


class Blocks:
    """Context manager that holds the cached blocks and unpersists them on exit."""

    def __init__(self, rows: DataFrame, pack: Callable[[pa.RecordBatch], Any]):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                yield pa.record_batch({"block": [pickle.dumps(pack(batch))]})

        get_checkpoint_dir(rows.sparkSession)
        packed_rdd = rows.mapInArrow(pack_batches, "block binary").rdd
        self._blocks = _cache_unbatched(
            packed_rdd.map(lambda row: pickle.loads(row.block))
        )
        # States are matched to blocks by position, so a lost block must be restored with the same row order.
        self._blocks.checkpoint()
        self._states: RDD | None = None
        self._pairs = self._blocks.map(lambda block: (block, {}))
        self._replaced: list[RDD] = []
        self._updates = 0
        self._tasks = packed_rdd.getNumPartitions()
        self._result_bytes = 0
        self._finishers: dict[int, Callable] = {}

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._replaced += filter(None, (self._blocks, self._states))
        self._free_replaced()

    def serve(self, learners: Sequence[Learner]) -> list:
        """Run the learners to completion and return their results. Each pass serves one request per active learner."""
        results, responses = [None] * len(learners), dict.fromkeys(range(len(learners)))
        steps: dict[int, list[Step]] = {index: [] for index in responses}
        while True:
            requests = {}
            for index, response in responses.items():
                try:
                    requests[index] = learners[index].send(response)
                except StopIteration as stop:
                    results[index] = stop.value
            if not requests:
                return results
            steps = {
                index: [*steps[index], *filter(None, [request.step])]
                for index, request in requests.items()
            }
            if max(map(len, steps.values())) >= _STEPS_PER_UPDATE:
                self._update(partial(_apply_steps, steps=steps))
                steps = {index: [] for index in steps}
            measure = partial(_measure, requests=requests, steps=steps)
            adders = {index: request.add for index, request in requests.items()}
            self._result_bytes = sum(request.size for request in requests.values())
            self._finishers = {
                index: request.finish
                for index, request in requests.items()
                if request.finish
            }
            responses = self.summarize(measure, partial(_add, adders=adders))

    def summarize(
        self, measure: Callable[[tuple], dict], add: Callable[[dict, dict], dict]
    ) -> dict:
        """Apply ``measure`` to each (block, states) pair in one pass, then reduce and finalize per learner."""
        sums = self._pairs.mapPartitionsWithIndex(
            _SerializedTask(partial(_aggregate_partition, measure=measure, add=add))
        )
        num_tasks = self._tasks
        min_tasks = 2
        finalize = partial(_apply_finishers, finishers=self._finishers)
        while num_tasks > _FAN_IN or (
            num_tasks > min_tasks
            and num_tasks * self._result_bytes > _MAX_COLLECT_BYTES
        ):
            num_tasks = math.ceil(num_tasks / _FAN_IN)
            min_tasks = 1
            sums = sums.repartition(num_tasks).mapPartitions(
                _SerializedTask(partial(_sum_in_task_order, add=add))
            )
        if num_tasks == 1:
            sums = sums.map(_SerializedTask(finalize))
        # Histograms are mostly empty bins and integer values, so they compress well.
        (total,) = _sum_in_task_order(
            map(from_parcel, sums.map(_SerializedTask(to_parcel)).collect()), add
        )
        _, summary = total if num_tasks == 1 else finalize(total)
        if num_tasks < self._tasks:
            sums.cleanShuffleDependencies()
        self._free_replaced()
        return summary

    def _update(self, update_states: Callable[[tuple], dict]) -> None:
        """Replace the cached states lazily; the next pass materializes them."""
        states_rdd = _cache_unbatched(
            self._pairs.map(_SerializedTask(update_states, lasting=True))
        )
        self._replaced += filter(None, [self._states])
        self._states, self._pairs = states_rdd, self._blocks.zip(states_rdd)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            states_rdd.checkpoint()

    def _free_replaced(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()


@dataclass(frozen=True)
class _SerializedTask:
    """Task function wrapper that reuses pickled library code, since re-pickling takes a third of a short pass.

    Set ``lasting`` to compress a function that stays in a cached RDD's lineage, as Spark keeps a copy per later pass.
    """

    function: Callable
    lasting: bool = False

    def __call__(self, *args: Any) -> Any:
        return self.function(*args)

    def __reduce__(self) -> tuple:
        buffer = io.BytesIO()
        _CodeCachingPickler(buffer).dump(self.function)
        return pickle.loads, (
            _CompressedBytes(buffer.getvalue()) if self.lasting else buffer.getvalue(),
        )


@dataclass(frozen=True)
class _CompressedBytes:
    """Wrapper that is compressed when pickled and unpickles as the original bytes."""

    plain: bytes

    def __reduce__(self) -> tuple:
        return zlib.decompress, (zlib.compress(self.plain, zlib.Z_BEST_SPEED),)


class _CodeCachingPickler(pickle.Pickler):
    _pickled = staticmethod(lru_cache(cloudpickle.dumps))

    def reducer_override(self, obj: Any) -> Any:
        if isinstance(obj, type | FunctionType) and obj.__module__.startswith(
            "touchline."
        ):
            return pickle.loads, (self._pickled(obj),)
        return NotImplemented


def _cache_unbatched(rdd: RDD) -> RDD:
    """Persist with an unbatched serializer so Spark can zip two cached RDDs without reserializing them in Python."""
    return rdd._reserialize(CPickleSerializer()).persist(StorageLevel.MEMORY_AND_DISK)


def _freeze_long_lived_objects() -> None:
    """Exclude long-lived objects from garbage collection.

    A reused worker runs GC after every task, and scanning all its modules takes longer than a short pass.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _aggregate_partition(
    task: int, pairs: Iterator[tuple], measure: Callable, add: Callable
) -> Iterator[tuple[int, Any]]:
    _freeze_long_lived_objects()
    if (first := next(pairs, None)) is not None:
        yield task, reduce(add, map(measure, pairs), measure(first))


def _sum_in_task_order(
    sums: Iterable[tuple[int, Any]], add: Callable
) -> Iterator[tuple[int, Any]]:
    """Reduce partial sums in task index order, so floating-point rounding does not depend on arrival order."""
    if sums_by_task := dict(sums):
        yield min(sums_by_task), reduce(
            add, map(sums_by_task.get, sorted(sums_by_task))
        )


def _apply_finishers(
    total: tuple[int, dict], finishers: dict[int, Callable]
) -> tuple[int, dict]:
    task, sums = total
    return task, sums | {
        index: finalize(sums[index]) for index, finalize in finishers.items()
    }


def _apply_steps(pair: tuple, steps: dict[int, list[Step]]) -> dict:
    block, cached_states = pair
    states = {index: cached_states.get(index) for index in steps}
    for index, learner_steps in steps.items():
        for step in learner_steps:
            states[index] = step(block, states[index])
    return states


def _measure(
    pair: tuple, requests: dict[int, Request], steps: dict[int, list[Step]]
) -> dict:
    return {
        index: requests[index].measure(pair[0], state)
        for index, state in _apply_steps(pair, steps).items()
    }


def _add(first: dict, second: dict, adders: dict[int, Callable]) -> dict:
    return {index: add(first[index], second[index]) for index, add in adders.items()}
