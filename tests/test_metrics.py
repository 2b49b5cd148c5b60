import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import pairwise_auc, run_sql
from touchline.plans import exploration, preparation, separation
from touchline.runtime import create_local_df


def cases(spark, groups):
    rows = [
        (name, int(target), float(score))
        for name, pairs in groups.items()
        for target, score in pairs
    ]
    df = create_local_df(spark, rows, "name string, target int, score double")
    return df.withColumn("prediction", (col("score") > 0.5).cast("int"))


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_estimated_attribute_auc(spark, data_dir):
    means = (
        run_sql(data_dir, preparation.ATTRIBUTE_MEANS_SQL)
        .to_pandas()
        .groupby("attribute_id")
    )
    estimates = separation.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(means)
    for row in estimates:
        group = means.get_group(row.attribute_id)
        target = (group.potential_label == "highlighted").astype(int)
        assert (row.positives, row.negatives) == (
            target.sum(),
            len(target) - target.sum(),
        )
        expected = (
            pytest.approx(pairwise_auc(target, group.mean_value), abs=0.003)
            if target.nunique() == 2
            else None
        )
        assert row.roc_auc_estimate == expected


def test_estimated_deciles(spark, data_dir):
    means = (
        run_sql(data_dir, preparation.ATTRIBUTE_MEANS_SQL)
        .to_pandas()
        .groupby("attribute_id")
        .mean_value
    )
    deciles = exploration.approx_attribute_deciles(spark, data_dir).collect()
    assert len(deciles) == 9 * len(means)
    for row in deciles:
        values = means.get_group(row.attribute_id)
        assert row.profiles == len(values) and (values == row.cut_value).any()
        assert (
            (values < row.cut_value).mean() - 0.001
            <= row.decile / 10
            <= (values <= row.cut_value).mean() + 0.001
        )


def test_estimated_distinct_counts(spark, data_dir):
    exact_counts = {
        row["column_name"]: row
        for row in run_sql(data_dir, exploration.COLUMN_COUNTS_SQL).to_pylist()
    }
    estimates = exploration.approx_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row.missing == exact_counts[row.column_name]["missing"]
        assert row.uniques_estimate == pytest.approx(
            exact_counts[row.column_name]["uniques"], rel=0.03
        )
