"""Count byte-level BPE tokens using vectorized, rank-ordered merges.

Each batch of texts is split into words, and the distinct words into pre-tokens. In each round, ``merges`` merges the
lowest-ranked pair for all distinct pre-tokens at once. The resulting token counts are then summed per text.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.expressions import text_or_empty
from touchline.llm.merges import MergeTable
from touchline.llm.ragged import get_utf8_buffer, segmented_sum, text_slices

# Standard byte-level BPE pre-tokenization: contractions, words, numbers, punctuation and whitespace.
_PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Below this code point, all Unicode versions in use agree on which characters are letters, numbers or whitespace.
_FAST_PATH_CHAR_LIMIT = chr(0x530)
_SLICE_BYTES = 12 * 2**20


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizer's merge table and its special tokens, which are sorted longest first."""

    merges: MergeTable
    specials: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [" " in token["content"] for token in added_tokens]
        if (
            not MergeTable.supports(model)
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        return cls(
            MergeTable.of(model),
            tuple(
                sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                )
            ),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each non-null text."""
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in text_slices(texts, _SLICE_BYTES):
            words, words_per_text = _split_before_spaces(texts[batch_slice])
            encoded = words.dictionary_encode()
            tokens_per_word = self._count_words(encoded.dictionary.to_pylist())
            counts[batch_slice] = segmented_sum(
                tokens_per_word[encoded.indices.to_numpy()], words_per_text
            )
        return counts

    def _count_words(self, words: list[str]) -> np.ndarray:
        special_pattern = regex.compile(
            "|".join(map(regex.escape, self.specials)) or "(?!)"
        )
        has_special = special_pattern.search(" ".join(words))
        pre_tokens, ends, special_counts = [], [], []
        for word in words:
            segments = special_pattern.split(word) if has_special else (word,)
            for segment in segments:
                pre_tokens += _pre_tokenize(segment)
            ends.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)
        tokens_per_pre_token = self.merges.encode(pre_tokens).value_lengths().to_numpy()
        return segmented_sum(
            tokens_per_pre_token, np.diff(np.array([0, *ends]))
        ) + np.array(special_counts, np.int64)


def _pre_tokenize(text: str) -> list[str]:
    if text.isascii() or max(text) < _FAST_PATH_CHAR_LIMIT:
        return _PRE_TOKEN_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that keep their leading space, and return the words and the word count per text.

    A split requires a preceding character that cannot be whitespace: visible ASCII, or U+00C0 to U+07FF. No
    pre-token crosses such a boundary.
    """
    data, lengths = get_utf8_buffer(texts)
    is_word_start = np.zeros(len(data), bool)
    follows_visible_char = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    is_word_start[2:] = (data[2:] == 0x20) & follows_visible_char
    ends = np.cumsum(lengths)
    is_word_start[(ends - lengths)[lengths > 0]] = True
    starts = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return words, np.diff(np.searchsorted(starts, ends), prepend=0)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens`` on every row, without a shuffle. Null and empty texts have 0 tokens.

    No special tokens are added, and there is no padding or truncation. A special token in the text counts as one token.
    """
    counter = TokenCounter.from_file(tokenizer_path)

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(counter.count(texts))

    return docs.withColumn("n_tokens", token_count(text_or_empty(text_col)))
