"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating its letter vectors by position and
multiplying them (binding). A text vector is the sum of its trigram vectors (bundling), and a language prototype is
the sum of its text vectors. Each text is assigned the language whose prototype has the highest cosine similarity.
All sums are integers, so results do not depend on partitioning.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

from touchline.functions.arrays import (
    bounded_slices,
    mix_hash,
    row_slices,
    find_run_starts,
)
from touchline.llm.expressions import text_or_empty
from touchline.llm.ragged import limit_arrow_batch_size
from touchline.runtime import DEFAULT_SEED, collect_bounded

UNDETERMINED = "und"
# More distinct labels than there are living languages indicates the wrong label column.
_MAX_LANGUAGES = 8_000
_WORD_SEPARATOR = 0
# Character budget for each batch of text chunks, and the minimum that a chunk counts towards it.
_SLICE_CHARACTERS, _MIN_CHARACTERS = 2**19, 2**11
_TEXT_BATCH_SIZE = 1024
# The cosine similarity of unrelated vectors has mean 0 and standard deviation 1 / sqrt(dimensions).
_MIN_Z_SCORE = 3


@dataclass(frozen=True)
class TrigramEncoder:
    """Encodes texts as hypervectors, ignoring case and collapsing everything between words into one separator."""

    dimensions: int = 2048
    seed: int = DEFAULT_SEED

    def bundle(
        self, texts: Sequence[str], group_ids: Sequence[int], n_groups: int
    ) -> np.ndarray:
        """Return the sum of the text vectors in each group. Texts without letters are skipped."""
        chunks, chunk_group_ids = [], []
        for text, group_id in zip(texts, group_ids, strict=True):
            if any(map(str.isalpha, text)):
                padded = f" {text.lower()} "
                starts = range(0, len(padded) - 2, _SLICE_CHARACTERS)
                chunks += [
                    padded[start : start + _SLICE_CHARACTERS + 2] for start in starts
                ]
                chunk_group_ids += [group_id] * len(starts)

        sums = np.zeros((n_groups, self.dimensions))
        for batch in bounded_slices(
            np.array([max(len(c), _MIN_CHARACTERS) for c in chunks]), _SLICE_CHARACTERS
        ):
            alphabet, chunk_ids, trigrams, counts = _count_trigrams(chunks[batch])
            groups, rows = np.unique(chunk_group_ids[batch], return_inverse=True)
            # Log-scale the counts so that one repeated word cannot dominate a text.
            sums[groups] += self._add_up(
                alphabet, rows[chunk_ids], trigrams, np.frexp(counts)[1], len(groups)
            )
        return sums

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one +1/-1 vector per letter, derived by hashing so that no shared vocabulary is needed."""
        hashes = mix_hash(
            mix_hash(code_points, self.seed)[:, None],
            np.arange(-(-self.dimensions // 64)),
        )
        return 1 - 2 * np.unpackbits(hashes.view(np.uint8), axis=1)[
            :, : self.dimensions
        ].astype(np.int8)

    def _add_up(
        self,
        alphabet: np.ndarray,
        row: np.ndarray,
        trigrams: np.ndarray,
        weight: np.ndarray,
        n_rows: int,
    ) -> np.ndarray:
        """Return weighted sums of trigram vectors, encoding each distinct trigram once. ``trigrams`` must be sorted."""
        letters = self.letter_vectors(alphabet)
        rotated = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        starts = find_run_starts(trigrams)
        col = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(trigrams)))
        sums = np.zeros((n_rows, self.dimensions), np.float32)
        for batch in row_slices(len(starts), self.dimensions):
            first, second, third = np.unravel_index(
                trigrams[starts[batch]], (len(alphabet),) * 3
            )
            vecs = rotated[0][first] * rotated[1][second] * rotated[2][third]
            span = slice(*np.searchsorted(col, [batch.start, batch.stop]))
            weights = np.zeros((n_rows, len(vecs)), np.float32)
            np.add.at(
                weights.ravel(),
                row[span] * len(vecs) + col[span] - batch.start,
                weight[span].astype(np.float32),
            )
            sums += weights @ vecs.astype(np.float32)
        return sums


def _count_trigrams(
    chunks: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel arrays of chunk index, trigram ID and count, sorted by trigram ID.

    A trigram ID is a three-digit number in base ``len(alphabet)``.
    """
    codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
    seen = np.flatnonzero(np.bincount(codes))
    alphabet = np.array(
        [
            _WORD_SEPARATOR,
            *(code for code in seen if unicodedata.category(chr(code))[0] in "LM"),
        ]
    )
    code_to_index = np.zeros(seen[-1] + 1, np.int64)
    code_to_index[alphabet] = np.arange(len(alphabet))
    chars = code_to_index[codes]
    chunk_ids = np.repeat(
        np.arange(len(chunks), dtype=np.int16), list(map(len, chunks))
    )

    repeated_sep = (
        (chars[1:] == _WORD_SEPARATOR)
        & (chars[:-1] == _WORD_SEPARATOR)
        & (chunk_ids[1:] == chunk_ids[:-1])
    )
    keep_mask = np.concatenate([[True], ~repeated_sep])
    chars = chars[keep_mask]
    chunk_ids = chunk_ids[keep_mask]
    trigrams = (chars[:-2] * len(alphabet) + chars[1:-1]) * len(alphabet) + chars[2:]
    keys = np.sort(
        (trigrams * len(chunks) + chunk_ids[2:])[chunk_ids[2:] == chunk_ids[:-2]]
    )
    starts = find_run_starts(keys) if len(keys) else keys
    trigram_ids, chunk_ids = np.divmod(keys[starts], len(chunks))
    return alphabet, chunk_ids, trigram_ids, np.diff(starts, append=len(keys))


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name."""

    encoder: TrigramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, the cosine similarity to that language's prototype, clipped at 0.

        Only the text column is used, and ties go to the language that sorts first. Texts that are null or have no
        letters get ``und`` with score 0, as do all texts if no languages were fitted.
        """
        prediction = self._verdict(docs, text_col)
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter to rows whose similarity to a fitted language is significantly above chance. Columns are unchanged."""
        return docs.filter(
            self._verdict(docs, text_col)["score"]
            > _MIN_Z_SCORE / self.encoder.dimensions**0.5
        )

    def _verdict(self, docs: DataFrame, text_col: str) -> Column:
        limit_arrow_batch_size(docs.sparkSession)
        labels = np.array([*self.languages, UNDETERMINED], object)

        @arrow_udf("language string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(self.languages))
            score = np.zeros(len(texts))
            for start in range(
                0, len(texts) if self.languages else 0, _TEXT_BATCH_SIZE
            ):
                batch = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
                vectors = self.encoder.bundle(batch, range(len(batch)), len(batch))
                rows = np.flatnonzero(vectors.any(axis=1))
                norms = np.outer(
                    np.linalg.norm(vectors[rows], axis=1),
                    np.linalg.norm(self.prototypes, axis=1),
                )
                cosines = vectors[rows] @ self.prototypes.T / norms
                best[start + rows], score[start + rows] = cosines.argmax(
                    axis=1
                ), cosines.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(labels[best], pa.string()), score], ["language", "score"]
            )

        return nearest_language(text_or_empty(text_col))


def fit_language_profiles(
    train_df: DataFrame,
    encoder: TrigramEncoder = TrigramEncoder(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageProfiles:
    """Fit one prototype per language in a single pass, shuffling only each partition's partial sums.

    Rows with a null label or no letters are ignored. Duplicate rows are counted each time they occur.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                rows = batch.slice(start, _TEXT_BATCH_SIZE)
                labels = rows["language"].dictionary_encode()
                vectors = encoder.bundle(
                    rows["text"].to_pylist(),
                    labels.indices.to_pylist(),
                    len(labels.dictionary),
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), vectors, strict=True
                ):
                    sums[language] += vector.astype(np.int64)
        for language, total in sums.items():
            yield pa.record_batch(
                {
                    "language": [language] * len(total),
                    "axis": np.arange(len(total)),
                    "sum": total,
                }
            )

    limit_arrow_batch_size(train_df.sparkSession)
    examples = train_df.select(
        F.col(label_col).cast("string").alias("language"),
        text_or_empty(text_col).alias("text"),
    )
    prototypes = (
        examples.filter(F.col("language").isNotNull())
        .mapInArrow(sum_by_language, "language string, axis bigint, sum bigint")
        .groupBy("language", "axis")
        .agg(F.sum("sum").alias("sum"))
        .groupBy("language")
        .agg(sort_array(collect_list(struct("axis", "sum")))["sum"].alias("vector"))
    )
    rows = sorted(
        row
        for row in collect_bounded(prototypes, _MAX_LANGUAGES, "languages")
        if any(row.vector)
    )
    return LanguageProfiles(
        encoder,
        tuple(row.language for row in rows),
        np.array([row.vector for row in rows], float),
    )
