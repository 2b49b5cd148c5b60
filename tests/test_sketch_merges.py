"""A quantile sketch grows with each merge, so the number of partial sketches must not scale with input partitions."""

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from touchline import models, profiles
from touchline.plans.exploration import approx_attribute_deciles

PARTITIONS = 20


@pytest.fixture
def sketched(monkeypatch) -> list:
    """Capture the DataFrames aggregated with percentile_approx during a test."""
    original_agg, captured_dfs = GroupedData.agg, []

    def spy_agg(grouped, *columns):
        if any("percentile_approx" in str(column) for column in columns):
            captured_dfs.append(grouped._df)
        return original_agg(grouped, *columns)

    monkeypatch.setattr(GroupedData, "agg", spy_agg)
    return captured_dfs


def max_sketches_per_group(captured_dfs: list, *groups: str) -> int:
    (df,) = captured_dfs
    group_partitions_df = df.select(*groups, spark_partition_id()).distinct()
    return group_partitions_df.groupBy(*groups).count().agg(F.max("count")).first()[0]


def make_partitioned_df(spark, *exprs: str):
    return spark.range(1, 1001, numPartitions=PARTITIONS).selectExpr(*exprs)


def test_bin_edges_use_bounded_sketch_count(spark, sketched):
    examples_df = make_partitioned_df(
        spark,
        "array(double(id), double(id % 7)) AS features",
        "int(id > 500) AS target",
    )
    model = models.DepthwiseBoosting(trees=1, max_depth=1).fit(examples_df)
    np.testing.assert_allclose(model.stages[0].cut[0], 500, atol=5)
    assert max_sketches_per_group(sketched, "feature") <= 8


def test_gradient_boosting_finds_exact_split_with_bounded_sketch_count(spark, sketched):
    examples_df = make_partitioned_df(
        spark,
        "array(double(id), double(id % 7)) AS features",
        "int(id > 333) AS target",
    )
    assert (
        models.GradientBoosting(trees=1, max_depth=1).fit(examples_df).stages[0].cut[0]
        == 333.5
    )
    assert max_sketches_per_group(sketched, "feature") <= 8


def test_deciles_use_bounded_sketch_count(spark, sketched, monkeypatch, empty_dir):
    means_df = make_partitioned_df(
        spark, "81L AS attribute_id", "double(id) AS mean_value"
    )
    monkeypatch.setattr(profiles, "attribute_means", lambda ratings, verdicts: means_df)
    deciles = approx_attribute_deciles(spark, empty_dir).orderBy("decile").collect()
    assert [(row.profiles, row.cut_value) for row in deciles] == [
        (1000, cut) for cut in range(100, 1000, 100)
    ]
    assert max_sketches_per_group(sketched, "attribute_id") <= 8
