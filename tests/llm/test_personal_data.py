import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    random_words,
    read_table_rows,
)
from touchline.llm.personal_data import (
    SEED_KINDS,
    BootstrapConfig,
    redact_personal_data,
    with_personal_spans,
)
from touchline.llm.queries import personal_data_spans

# All addresses, numbers and handles in this file are synthetic test data.
TEXT_FRAGMENTS = [
    *"@.-+ ()1a😀\n",
    "b@c.de",
    "10.0.0.255",
    "256",
    "007",
    "4111 1111-1111 1111",
    "+1 (555) 010-0199",
    "é",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_identifiers(docs, bootstrap_config):
    rows = with_personal_spans(docs, bootstrap_config).collect()
    return sorted(
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    )


def test_seed_spans_match_reference_rules(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.fg",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=14)) for _ in range(600)),
    ]
    rows_by_id = collect_by_key(
        with_personal_spans(documents(spark, texts).withColumn("spans", lit("old")))
    )
    for i, text in enumerate(texts):
        assert [
            tuple(span) for span in rows_by_id[i].spans if span.kind in SEED_KINDS
        ] == reference_seed_spans(text), text


def test_bootstrapping_expands_seeds_only_through_specific_patterns(spark):
    handles = ["kit_99", "@sam_lee", "555 010 0123"]
    lines = [f"Reach me at user{n}@example.org" for n in range(6)] + [
        f"reach me at: {handle}." for handle in handles
    ]
    lines += [f"my alias {handle}" for handle in [*handles, "robin_42"]] + [
        "signed robin_42",
        "ask me at noon",
    ]
    # Negative cases: a common phrase that precedes seeds, and a specific one that mostly precedes other identifiers.
    lines += (
        [f"of the 10.0.0.{n}" for n in range(6)]
        + ["of the 2024-05-06"]
        + ["most of the time"] * 60
    )
    lines += [f"part no 10.0.1.{n}" for n in range(3)] + [
        f"part no AB-100{n}" for n in range(9)
    ]
    docs = documents(
        spark, [f"{random_words(i, 1)[0]} {line} end" for i, line in enumerate(lines)]
    )
    assert collect_discovered_identifiers(docs, BootstrapConfig(rounds=1)) == sorted(
        handles * 2
    )
    assert collect_discovered_identifiers(docs, BootstrapConfig()) == sorted(
        [*handles, "robin_42"] * 2
    )


def test_redaction_masks_all_spans_and_preserves_other_text(spark):
    long_runs = "a" * 100_000 + " @ " + "1" * 100_000 + " x " + "1 " * 50_000
    cases = {
        "😀 a@b.cd, 10.0.0.1 é": "😀 [EMAIL], [IP] é",
        "x 10.0.0.1@b.cd +10.100.100.100 y": "x [IP] [PHONE] y",
        "é a@b.cd\n" * 5_000: "é [EMAIL]\n" * 5_000,
        long_runs + "a@" + "b." * 50_000 + "c": long_runs + "[EMAIL]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, [*cases] * 2, ids=[1, 1, None, *range(3, len(cases))] * 2)
    docs = docs.withColumns({"original": col("text"), "_row": lit(0), "_spans": lit(0)})
    redacted_df = redact_personal_data(docs)
    rows = redacted_df.collect()
    assert redacted_df.columns == docs.columns and len(rows) == 2 * len(cases)
    assert all(row.text == cases[row.original] for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_query_returns_seed_span_counts_and_checksum(spark, medium_dir):
    rows_by_id = collect_by_key(personal_data_spans(spark, medium_dir))
    for doc in read_table_rows(medium_dir, "documents"):
        seed_spans, row = reference_seed_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in seed_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in seed_spans)
            for kind in SEED_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
