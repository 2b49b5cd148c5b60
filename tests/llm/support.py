"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random

import pyarrow.parquet as pq

from touchline.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 34 !!",
    "😀 émoji ß İ 漢字かな",
    *["same words here"] * 2,
    "a\x00b\x1fc",
]


def documents(spark, texts, ids=None, langs=None, sources=None, partitions=2):
    """Create a DataFrame with the ``documents`` schema. Ids default to a sequence starting at 0."""
    num_docs = len(texts)
    columns = (
        ids or range(num_docs),
        texts,
        langs or ["en"] * num_docs,
        sources or ["web"] * num_docs,
    )
    rows = [(*row, row[1] and len(row[1]) or 0) for row in zip(*columns, strict=True)]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def random_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def replace_random_words(words, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words and return the result as a space-separated string."""
    rng, words = random.Random(seed), list(words)
    for i, word in zip(
        rng.sample(range(len(words)), n_edits),
        random_words(f"edit {seed}", n_edits),
        strict=True,
    ):
        words[i] = word
    return " ".join(words)


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: set() for node in nodes}
    component_ids = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
