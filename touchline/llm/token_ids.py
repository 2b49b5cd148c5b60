"""Token ids from a ``tokenizers`` file, for use inside tasks."""

import json
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from touchline.functions.arrays import to_lists
from touchline.llm.merges import MergeTable
from touchline.llm.ragged import segmented_sum, split_words, text_slices

# The library needs some hundred bytes of memory for each byte of text that it is given at once.
_LIBRARY_BYTES, _MERGE_BYTES = 2**15, 2**17
_CACHE_BYTES = 16 * 2**20
_WHITESPACE_PROBE = " One, two\tthree\n\nfour  5 6\r\nit 's \x0b\x0c é "

# How tokenizers of lower-case words prepare a text, as their files spell it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Visible ASCII but for the "<" of special tokens, and Latin letters. Normalising these only lowers their case.
_LATIN_WORD_PATTERN = r"^[!-;=-~\x{C0}-\x{17F}]+$"


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON, whether it ignores white space, and its merges if it is one of lower-case words."""

    definition: str
    drops_spaces: bool
    word_merges: MergeTable | None

    @classmethod
    def parse(cls, definition: str) -> "TokenizerSpec":
        """Done once, before the tasks start."""
        spec = json.loads(definition)
        of_words = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (spec["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all("<" in token["content"] for token in spec["added_tokens"])
            and MergeTable.supports(spec["model"])
        )
        encode = partial(_load_tokenizer(definition).encode, add_special_tokens=False)
        alike = (
            encode(_WHITESPACE_PROBE).ids
            == encode(_WHITESPACE_PROBE.split(), is_pretokenized=True).ids
        )
        drops_spaces = alike and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
        return cls(
            definition, drops_spaces, MergeTable.of(spec["model"]) if of_words else None
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class TokenEncoder:
    """Encodes whole texts as the library does, without added tokens, padding or truncation.

    A tokenizer that drops white space encodes every word by itself, so each distinct word is encoded only once.
    Latin words are merged as arrays where the tokenizer allows it, and all others go to the library.
    """

    def __init__(self, spec: TokenizerSpec):
        self._spec, self._merges = spec, spec.word_merges
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._spec.definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some non-null texts, one text after the other, and how many each has."""
        if not self._spec.drops_spaces:
            encoded = [
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
                [len(ids) for ids in encoded]
            )
        words = split_words(texts.cast(pa.string()))
        per_word = self._look_up(words.distinct).take(words.index)
        return per_word.flatten().to_numpy(), segmented_sum(
            per_word.value_lengths().to_numpy(), words.counts
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        wanted_at = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        place = np.full(len(words), -1)
        place[wanted_at[wanted_at >= 0]] = np.flatnonzero(wanted_at >= 0)
        new = np.flatnonzero(place < 0)
        latin = np.array(
            pc.match_substring_regex(words.take(new), _LATIN_WORD_PATTERN), bool
        ) & (self._merges is not None)
        for chosen, encode, limit in (
            (new[latin], self._by_merging, _MERGE_BYTES),
            (new[~latin], self._by_library, _LIBRARY_BYTES),
        ):
            unknown = words.take(chosen)
            place[chosen] = len(self._words) + np.arange(len(chosen))
            encoded = [
                encode(unknown[part].to_pylist())
                for part in text_slices(unknown, limit)
            ]
            self._words, self._ids = pa.concat_arrays(
                [self._words, unknown]
            ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(place)

    def _by_merging(self, words: list[str]) -> pa.ListArray:
        """One search finds the pre-tokens of all the words; a space behind each word marks where it ends."""
        found = np.array(
            regex.findall(f"{_WORD_PATTERN}| ", " ".join([*words, ""]).lower()), object
        )
        real = found != " "
        ids = self._merges.encode(found[real].tolist())
        pre_tokens_per_word = np.diff(np.flatnonzero(~real), prepend=-1) - 1
        return to_lists(
            ids.flatten().to_numpy(),
            segmented_sum(ids.value_lengths().to_numpy(), pre_tokens_per_word),
        )

    def _by_library(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_lists(np.array(encoding.ids, np.uint32), lengths)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )
