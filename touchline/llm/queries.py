"""Queries that apply the corpus operators to whole tables. Each query is a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from touchline.llm.embedding_duplicates import find_duplicate_embeddings
from touchline.llm.expressions import text_or_empty, word_count
from touchline.llm.language import fit_language_profiles
from touchline.llm.licenses import with_licenses
from touchline.llm.main_text import with_main_text
from touchline.llm.mixing import assign_cyclic_weights, with_copies
from touchline.llm.near_duplicates import TensoredMinHash, find_near_duplicates
from touchline.llm.packing import pack_documents
from touchline.llm.personal_data import SEED_KINDS, with_personal_spans
from touchline.llm.tables import read_corpus_table, tokenizer_file
from touchline.llm.token_counts import with_token_counts
from touchline.runtime import materialize

SOURCE_WEIGHTS = (3, 1, 2)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Notice phrases whose counts and positions appear in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted on the two thirds that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 3 == 1)
    profiles = fit_language_profiles(docs.filter(~col("held_out")))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their terms, and the positions of ``BASE_PHRASES`` matches."""
    docs = with_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return docs.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        _format_labels(base_notices["label"]).alias("base_labels"),
        _format_labels(concat(base_notices["label"], "licenses")).alias("labels"),
        "score",
        "terms",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights of 3, 1 and 2, and report the number of words sampled from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = with_copies(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and list each piece with a checksum of its token IDs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings connected by cosine similarity >= 0.93, and keep one per cluster."""
    return find_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document, with a SHA-256 digest of the rule-based (seed) spans."""
    docs = with_personal_spans(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*SEED_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 0.85 on three-word shingles, and keep one per cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, TensoredMinHash(shingle_words=3, threshold=0.85))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 512 tokens."""
    docs = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return docs.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
