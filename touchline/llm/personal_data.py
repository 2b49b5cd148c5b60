"""Personal data by bootstrapped contextual extraction, from built-in functions alone.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The one or two words before
a seed are a pattern, and every string that looks like an identifier is an instance of the patterns before it.
Patterns and instances then score each other in turns (Agichtein and Gravano, 2000): a pattern is as reliable as its
instances are on average, and an instance is nearly as reliable as its best trusted pattern. So "reach me at" learns
from phone numbers to find handles, and those teach the next round new patterns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.expressions import let, text_or_empty, unique_column_name
from touchline.llm.spans import drop_overlapping, find_matches, mask_spans
from touchline.runtime import broadcast_if_small, materialize, materialize_columns


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, at: Column) -> Column:
        weighted = digit.cast("int") * (1 + at % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Each kind of seed with its pattern and its test. Possessive repeats and the checks on the character before keep
# the search linear, and its stack flat, on long runs of letters or digits.
_SEED_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
SEED_KINDS = tuple(_SEED_RULES)
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# An identifier is a run of letters, digits and joining signs, or of spaced groups of digits, with a telling sign.
_IDENTIFIER_MARKER = "[0-9@_]"
_IDENTIFIER_CHAR = r"[\p{L}0-9@_+]"
_IDENTIFIER_PATTERN = (
    rf"(?<![\p{{L}}0-9@_+./-])(?=[\p{{L}}+./-]*+{_IDENTIFIER_MARKER})"
    rf"{_IDENTIFIER_CHAR}++(?:(?:[./-]|(?<=[0-9])\)? \(?(?=[0-9])){_IDENTIFIER_CHAR}++)*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_WORD_PATTERN = r"""[^\s"'(),:;<=>\[\]]+"""
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted, and how far trust spreads.

    A pattern needs ``min_support`` distinct known instances and a mean reliability of ``min_confidence``. At least
    ``min_specificity`` of all its occurrences in the corpus must stand before an identifier, which rules out
    phrases such as "of the". Each step away from the seeds multiplies reliability by ``decay``.
    """

    rounds: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    decay: float = 0.95


def with_personal_spans(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    key: str = "doc_id",
    text: str = "text",
    name: str = "spans",
) -> DataFrame:
    """Add or replace column ``name`` on every row: its spans, in the order of ``KINDS`` and then of their start.

    Seeds of different kinds may overlap; a discovered identifier overlaps nothing. Null and empty texts have no
    spans. Patterns are learned from all of ``docs``. Keys may be null or repeated, and a value supports a pattern
    once however often it is copied.
    """
    content = text_or_empty(text)
    # Seeded apart, the two hashes identify a text under a key even if keys repeat.
    row = concat_ws(":", xxhash64(key, content), xxhash64(content))
    found = docs.filter(content.rlike(_IDENTIFIER_MARKER)).select(
        row.alias("row"), _extract_mentions(content).alias("mentions")
    )
    words = _words(col("before"))
    mentions = materialize_columns(
        found.select("row", inline_outer("mentions"))
        .filter(col("kind").isNotNull())
        .select(
            "row",
            "kind",
            "start",
            "end",
            xxhash64(lower("value")).alias("instance"),
            let(
                words,
                lambda known: array_compact(
                    _hash_context_patterns(known, size(known) - 1)
                ),
            ).alias("patterns"),
        )
    )
    is_seed = col("kind") != DISCOVERED_KIND
    reliable = _find_reliable_instances(
        mentions, docs.select(content.alias("text")), bootstrap
    )
    personal = mentions.filter(is_seed).unionByName(
        mentions.filter(~is_seed).join(reliable, "instance", "left_semi")
    )

    span = struct(
        array_position(lit(list(KINDS)), col("kind")),
        struct("kind", "start", "end").alias("span"),
    )
    per_row = personal.groupBy("row").agg(sort_array(collect_set(span))["span"])
    row_name = unique_column_name(docs, "_row")
    spans_name = unique_column_name(docs, "_found")
    per_row = broadcast_if_small(per_row.toDF(row_name, spans_name))
    joined = docs.withColumn(row_name, row).join(per_row, row_name, "left")
    return joined.withColumn(
        name, coalesce(spans_name, array().cast(_SPANS_TYPE))
    ).drop(row_name, spans_name)


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """All rows, with each span in their text replaced by a mark such as ``[EMAIL]``. Other texts stay as they are."""
    spans = unique_column_name(docs, "_spans")
    masked = when(
        size(spans) > 0, mask_spans(text_or_empty(text), col(spans))
    ).otherwise(col(text))
    return (
        with_personal_spans(docs, bootstrap, key, text, spans)
        .withColumn(text, masked)
        .drop(spans)
    )


def _extract_mentions(text: Column) -> Column:
    """The seeds in a text, and the possible identifiers that overlap none of them."""

    def passing(kind: str, pattern: str, test: Callable[[Column], Column]) -> Column:
        return F.filter(
            find_matches(text, pattern, kind), lambda match: test(match["value"])
        )

    seeds = (
        passing(kind, pattern, test) for kind, (pattern, test) in _SEED_RULES.items()
    )
    candidates = passing(
        DISCOVERED_KIND,
        _IDENTIFIER_PATTERN,
        lambda value: length(value) >= _MIN_IDENTIFIER_LENGTH,
    )
    return drop_overlapping(concat(*seeds, candidates), DISCOVERED_KIND)


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _hash_context_patterns(words: Column, at: Column) -> Column:
    """The hashes of the one and of the two words that end at a place; null where there are too few."""
    last = get(words, at)
    previous = get(words, at - 1)
    return array(when(at >= 0, xxhash64(last)), when(at >= 1, xxhash64(previous, last)))


def _find_reliable_instances(
    mentions: DataFrame, texts: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The seeds and the instances of trusted patterns, once trust has stopped spreading or the rounds are over."""
    seeds = (
        mentions.filter(col("kind") != DISCOVERED_KIND)
        .select("instance", lit(1.0).alias("reliability"))
        .distinct()
    )
    seeds = reliable = broadcast_if_small(seeds)
    graph = materialize(_build_pattern_graph(mentions, texts, bootstrap))
    # Decimal sums do not depend on the order of the rows, so a pattern at the threshold always falls the same way.
    confidence = F.sum(col("reliability").cast("decimal(10, 9)")).cast(
        "double"
    ) / count("*")
    total_before = 0
    for _ in range(bootstrap.rounds):
        trusted = broadcast_if_small(
            graph.join(reliable, "instance", "left")
            .groupBy("pattern")
            .agg(confidence.alias("confidence"), count("reliability").alias("support"))
            .filter(
                (col("confidence") >= bootstrap.min_confidence)
                & (col("support") >= bootstrap.min_support)
            )
        )
        total = (
            trusted.agg(F.sum(col("confidence").cast("decimal(10, 9)"))).first()[0] or 0
        )
        if total == total_before:
            break
        total_before = total
        inherited = (col("confidence") * bootstrap.decay).alias("reliability")
        reached = (
            graph.join(trusted, "pattern")
            .select("instance", inherited)
            .unionByName(seeds)
        )
        reliable = broadcast_if_small(
            reached.groupBy("instance").agg(F.max("reliability").alias("reliability"))
        )
    return reliable


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The distinct pairs of ``pattern`` and ``instance``, for the patterns that are specific to identifiers."""
    edges = (
        mentions.select("instance", explode("patterns").alias("pattern"))
        .groupBy("pattern", "instance")
        .count()
    )
    induced = broadcast_if_small(
        edges.groupBy("pattern")
        .agg(F.sum("count").alias("hits"), count("*").alias("instances"))
        .filter(col("instances") >= bootstrap.min_support)
        .drop("instances")
    )
    occurrences = (
        texts.select(_words(col("text")).alias("words"))
        .select("words", posexplode_outer("words").alias("at", "word"))
        .select(
            explode(_hash_context_patterns(col("words"), col("at"))).alias("pattern")
        )
    )
    counted = occurrences.join(induced, "pattern").groupBy("pattern", "hits").count()
    specific = counted.filter(
        col("hits") >= bootstrap.min_specificity * col("count")
    ).select("pattern")
    return edges.join(broadcast_if_small(specific), "pattern").drop("count")
