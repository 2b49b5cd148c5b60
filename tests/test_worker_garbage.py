"""Reused Python workers run garbage collection after every task, which must not delay the next short pass."""

import gc
from operator import add

from touchline.models.blocks import _aggregate_partition


def test_aggregate_partition_freezes_gc_objects_only_once():
    try:
        assert list(_aggregate_partition(0, iter([1, 2]), abs, add)) == [(0, 3)]
        assert len(gc.get_objects()) < 5_000

        new_object = [[]]
        list(_aggregate_partition(0, iter([1, 2]), abs, add))
        assert any(obj is new_object for obj in gc.get_objects())
    finally:
        gc.unfreeze()
