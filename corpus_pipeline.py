"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the ``documents`` schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from touchline.llm.expressions import word_count
from touchline.llm.language import fit_language_profiles
from touchline.llm.mixing import mix_documents, assign_cyclic_weights
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.packing import pack_documents
from touchline.llm.personal_data import redact_personal_data
from touchline.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SOURCE_WEIGHTS
from touchline.llm.tables import read_corpus_table, tokenizer_file
from touchline.runtime import materialize_columns


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and filter out documents that match no profile.

    Null texts and texts with no letters are dropped. Unlabelled documents are kept if they match a profile.
    """
    return fit_language_profiles(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id in each near-duplicate group.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so per-source word counts match the source weights. Copies keep their id."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including copies, and return each piece's token ids and position in a 2,048-token sequence."""
    pieces = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs
