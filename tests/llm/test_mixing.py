import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import documents, read_table_rows
from touchline.llm.expressions import word_count
from touchline.llm.mixing import (
    EntropyBalancing,
    mix_documents,
    assign_cyclic_weights,
    with_copies,
)
from touchline.llm.queries import source_mix
from touchline.runtime import create_local_df


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / (
            sum(weights[source] for source in sizes.keys() - capped) or 1
        )
        targets = {
            source: 2 * size if source in capped else scale * weights[source]
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source, size in sizes.items() if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= over_cap


def check_mix(rows, weights):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-4, abs=0.02
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
    return rows_by_source


def test_exponentially_tilted_rates_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    weights = {"hot": 2.0, "rare": 3.0, "middle": 3.0, None: 1.0, "blank": 1.0}
    sources = (
        ["hot"] * 600
        + ["rare"] * 5
        + ["middle"] * 600
        + [None] * 200
        + ["unlisted"] * 20
    )
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.2)))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "blank", 0), (-2, "hot", None), (None, "hot", 9), (None, "hot", 9)]
    df = create_local_df(
        spark, rows, "doc_id bigint, source string, size bigint"
    ).withColumn("rate", lit("old"))
    weights_df = create_local_df(spark, weights.items(), "source string, weight double")
    method = EntropyBalancing(size_power=1)
    single_partition, multi_partition = (
        with_copies(df.repartition(n), weights_df, col("size"), method).collect()
        for n in (1, 4)
    )
    assert Counter(single_partition) == Counter(multi_partition) and len(
        single_partition
    ) == len(rows)

    hot_rows = check_mix(single_partition, {**weights, "unlisted": 0})["hot"]
    tilts = [
        math.log(row.rate) / row.size for row in hot_rows if row.size and row.rate < 2
    ]
    assert tilts == pytest.approx([tilts[0]] * len(tilts))
    assert sum(row.copies * row.size for row in hot_rows) == pytest.approx(
        hot_rows[0].target, rel=0.002
    )


def test_mixed_rows_are_unchanged_copies(spark):
    docs = documents(
        spark, ["one two"] * 40 + [None], sources=["a"] * 20 + ["b"] * 20 + ["c"]
    )
    docs = docs.withColumns({"size": lit("old"), "copies": lit("old"), "row": lit(0)})
    mixed_df = mix_documents(
        docs,
        assign_cyclic_weights(docs, (3, 1)),
        word_count("text"),
        EntropyBalancing(volume=1),
    )
    rows = mixed_df.collect()
    assert set(rows) <= set(docs.collect()) and mixed_df.columns == docs.columns
    assert Counter(row.source for row in rows) == {"a": 30, "b": 10}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [""] * 6, sources=[None, "😀", "\N{FULLWIDTH TILDE}", "b", "B", "b"]
    )
    weights = dict(assign_cyclic_weights(docs, (3, 1, 2)).collect())
    assert weights == {"B": 3, "b": 1, "\N{FULLWIDTH TILDE}": 2, "😀": 3, None: 1}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        mix_documents(
            docs, assign_cyclic_weights(docs, (1,)), word_count("text")
        ).collect()
        == []
    )


def test_query_meets_all_source_targets(spark, small_dir):
    rows = source_mix(spark, small_dir).collect()
    docs = read_table_rows(small_dir, "documents")
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs
    }
    assert all(row.taken == row.copies * row.size for row in rows)
    check_mix(
        rows,
        {
            source: (3, 1, 2)[i % 3]
            for i, source in enumerate(sorted({row.source for row in rows}))
        },
    )
