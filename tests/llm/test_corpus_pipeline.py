"""Test the pipeline stages on a small corpus. All texts and addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import documents, replace_random_words, random_words
from touchline.runtime import materialize_columns


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    texts = [" ".join(random_words(seed, 150, "aeiklmn")) for seed in range(30)]
    texts += [
        texts[0],
        replace_random_words(texts[1].split(), 1, 1),
        texts[2] + " mail kim@example.org " + texts[3],
        texts[29],
    ]
    texts += [None, "", "123 456", " ".join(random_words(99, 5_000, "aeiklmn"))]
    ids = [*range(33), 29, *range(34, 38)]
    docs = documents(
        spark, texts, ids, ["en", None] * 19, ["web"] * 20 + [None] * 10 + ["news"] * 8
    )
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    conflicting_columns = {
        name: lit("old") for name in ("score", "kept", "spans", "size", "length")
    }
    docs.withColumns(conflicting_columns).write.parquet(f"{data_dir}/documents.parquet")

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]

    def materialize_and_capture(df):
        stage_dfs.append(materialize_columns(df))
        return stage_dfs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize_columns", materialize_and_capture)
        corpus_pipeline.run(spark, data_dir)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_language_filter_drops_only_unidentified_texts(stages):
    assert set(count_doc_ids(stages[0]) - count_doc_ids(stages[1])) == {
        34,
        35,
        36,
    } and set(stages[1]) <= set(stages[0])


def test_deduplication_keeps_one_document_per_group(stages):
    assert count_doc_ids(stages[1]) - count_doc_ids(stages[2]) == {29: 1, 30: 1, 31: 1}


def test_redaction_changes_only_rows_with_pii(stages):
    (changed_row,) = set(stages[3]) - set(stages[2])
    assert (
        changed_row.doc_id == 32
        and " mail [EMAIL] " in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    assert count_doc_ids(stages[3]) == count_doc_ids(stages[2])


def test_mixing_increases_word_count_by_50_percent(stages):
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in stages[3:5]
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 2_500 + 150
        and max(count_doc_ids(stages[4]).values()) == 2
    )


def test_packing_includes_every_document_copy(stages):
    assert count_doc_ids(row for row in stages[5] if row.start == 0) == count_doc_ids(
        stages[4]
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in stages[5]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
