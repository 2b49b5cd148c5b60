"""Byte-pair merges for many pre-tokens at once, for use inside tasks.

The pre-tokens are held as one flat array of symbols with a length for each. In every round, each pre-token merges
all occurrences of its own lowest-ranked pair, and those with nothing left to merge leave the array. What survives of
a pre-token is its tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.functions.arrays import bounded_slices, to_lists
from touchline.llm.ragged import get_utf8_buffer, segmented_sum

_NO_MERGE_RANK = np.iinfo(np.int32).max
_TOMBSTONE = -1
_MERGE_BATCH_BYTES = 2**18


def _bytes_to_unicode() -> list[str]:
    """The character that spells each byte in a vocabulary: itself if it is visible, else the next from U+0100."""
    stand_ins = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(stand_ins)
        for char in map(chr, range(256))
    ]


@dataclass(frozen=True)
class MergeTable:
    """A tokenizer's merges as arrays. ``pairs`` is sorted; ``bridged`` tells which two bytes any merge joins."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    bridged: np.ndarray

    @staticmethod
    def supports(model: dict) -> bool:
        """Whether the ``model`` of a ``tokenizers`` file merges by rank alone."""
        variations = ("dropout", "continuing_subword_prefix", "ignore_merges")
        return model["type"] == "BPE" and not any(map(model.get, variations))

    @classmethod
    def of(cls, model: dict) -> "MergeTable":
        """The table for a supported model over bytes."""
        ids = model["vocab"]
        byte_of = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        bridged = np.zeros((256, 256), bool)
        bridged[
            [byte_of[left[-1]] for left, _ in merges],
            [byte_of[right[0]] for _, right in merges],
        ] = True
        return cls(
            byte_ids=np.array([ids[char] for char in byte_of], np.int32),
            last_byte_ids=np.array([ids[char + suffix] for char in byte_of], np.int32),
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs).astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            bridged=bridged,
        )

    def encode(self, pre_tokens: list[str]) -> pa.ListArray:
        """The ids of each non-empty pre-token. Each distinct one is merged once.

        Cutting where no merge can join two bytes keeps a very long pre-token from needing very many rounds.
        """
        distinct = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        data, lengths = get_utf8_buffer(distinct.dictionary)
        ends = np.cumsum(lengths)
        symbols = self.byte_ids[data]
        begins = np.zeros(len(data), bool)
        symbols[ends - 1] = self.last_byte_ids[data[ends - 1]]
        begins[1:] = ~self.bridged[data[:-1], data[1:]]
        begins[ends - lengths] = True
        bounds = np.append(np.flatnonzero(begins), len(data))
        sizes = np.diff(bounds)
        for part in bounded_slices(sizes, _MERGE_BATCH_BYTES):
            self._merge(symbols[bounds[part.start] : bounds[part.stop]], sizes[part])
        survives = symbols != _TOMBSTONE
        return to_lists(
            symbols[survives].astype(np.uint32), segmented_sum(survives, lengths)
        ).take(distinct.indices)

    def _merge(self, result: np.ndarray, lengths: np.ndarray) -> None:
        """Merge consecutive sequences in place. A token ends up where its first byte was."""
        symbols = result.astype(np.int64)
        origin = np.arange(len(result))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(lengths):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE_RANK
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            merging = lowest != _NO_MERGE_RANK
            stays = np.repeat(merging, lengths)
            at = _drop_overlapping_pairs(
                np.flatnonzero(stays & (ranks == np.repeat(lowest, lengths)))
            )

            result[origin[at]] = symbols[at] = self.merged_ids[ranks[at]]
            result[origin[at + 1]], stays[at + 1] = _TOMBSTONE, False
            stale = np.zeros(len(symbols), bool)
            stale[at] = stale[at - 1] = True
            lengths = (lengths - np.diff(np.searchsorted(at, ends), prepend=0))[merging]
            symbols = symbols[stays]
            origin = origin[stays]
            ranks = ranks[stays]
            renewed = np.flatnonzero(stale[stays][:-1])
            ranks[renewed] = self._rank(symbols[renewed], symbols[renewed + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        found = np.searchsorted(self.pairs, wanted).clip(max=len(self.pairs) - 1)
        return np.where(
            self.pairs[found] == wanted, self.pair_ranks[found], _NO_MERGE_RANK
        )


def _drop_overlapping_pairs(at: np.ndarray) -> np.ndarray:
    """Of pairs at consecutive places, as in "aaaa", every second one from the left."""
    run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
    return at[(at - run_start) % 2 == 0]
