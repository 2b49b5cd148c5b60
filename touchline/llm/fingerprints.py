"""Order MinHash fingerprints (Marçais et al., 2019), from built-in functions alone.

Plain MinHash sees a text as a set, so it misses reordering and repetition. Here every k-mer is numbered by its
occurrence, each hash function selects the few smallest numbered k-mers, and these are hashed as a tuple in the
order of the text. Two texts share a tuple only if they share its k-mers in that order, so likeness falls with
edit distance.

The hash functions are rotations of one hash around a ring. Each is a uniform order by itself, and one sort
serves them all: a function's smallest k-mers are those that follow its starting point on the ring.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    expr,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.expressions import count_below, let, text_or_empty
from touchline.runtime import DEFAULT_SEED

# From Thai onwards come the scripts that are written without spaces, so there each character is a symbol.
_SYMBOL_PATTERN = r"[\x21-\x{0DFF}]+|[^\x00-\x20]"
# A k-mer travels as one bigint, a hash above its position, so that sorting by hash keeps ties in text order.
_POSITION, _HASH = 2**28 - 1, -(2**28)


@dataclass(frozen=True)
class OrderMinHash:
    """Signatures of ``tuples`` hashes, each of ``tuple_size`` k-mers of ``kmer_size`` symbols.

    A symbol is a word between white space, or one character from U+0E00 onwards. The last k-mers of a
    text are shorter, so every symbol starts one. Null, empty and blank texts share the signature of no k-mers.
    """

    kmer_size: int = 2
    tuple_size: int = 2
    tuples: int = 64
    seed: int = DEFAULT_SEED

    def signature(self, text: Column | str) -> Column:
        """The signature of a whole text, as an array of integers."""
        symbols = regexp_extract_all(text_or_empty(text), lit(_SYMBOL_PATTERN), 0)
        return let(self._ring(let(symbols, self._kmers)), self._tuples)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """From 0 to 1: the share of equal tuples, taken to the root that puts it on the scale of single k-mers."""
        equal = size(array_remove(zip_with(first, second, lambda a, b: a == b), False))
        return F.pow(equal / self.tuples, 1 / self.tuple_size)

    def _kmers(self, symbols: Column) -> Column:
        def kmer(symbol: Column, at: Column) -> Column:
            following = (get(symbols, at + step) for step in range(1, self.kmer_size))
            return xxhash64(symbol, *following).bitwiseAND(_HASH).bitwiseOR(at)

        return transform(symbols, kmer)

    def _ring(self, kmers: Column) -> Column:
        """The positions of the k-mers, sorted by the hash of k-mer and occurrence number."""

        def numbered(grouped: Column) -> Column:
            def rehash(entry: Column, at: Column) -> Column:
                kmer = entry.bitwiseAND(_HASH)
                occurrence = when(
                    get(grouped, at - 1) >= kmer, at - count_below(grouped, kmer)
                ).otherwise(0)
                rank = xxhash64(kmer, occurrence, lit(self.seed))
                return rank.bitwiseAND(_HASH).bitwiseOR(entry.bitwiseAND(_POSITION))

            return transform(grouped, rehash)

        return sort_array(let(sort_array(kmers), numbered))

    def _tuples(self, ring: Column) -> Column:
        def position_first(entry: Column) -> Column:
            return struct(
                entry.bitwiseAND(_POSITION).alias("position"),
                entry.bitwiseAND(_HASH).alias("kmer"),
            )

        def hash_tuple(first: Column) -> Column:
            smallest = array(
                *(
                    get(ring, try_mod(first + step, size(ring)))
                    for step in range(self.tuple_size)
                )
            )
            return F.hash(sort_array(transform(smallest, position_first))["kmer"])

        starts = ", ".join(
            f"{turn * 2**64 // self.tuples - 2**63}L" for turn in range(self.tuples)
        )
        return transform(
            transform(expr(f"array({starts})"), lambda start: count_below(ring, start)),
            hash_tuple,
        )


def signature_to_hex(signature: Column | str) -> Column:
    """A signature as a string with eight hexadecimal digits per tuple."""
    digits = transform(
        signature,
        lambda value: lpad(F.hex(value.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return lower(array_join(digits, ""))


def with_signatures(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash(), text: str = "text"
) -> DataFrame:
    """Add or replace ``signature`` on every row, without a shuffle. Equal texts get equal signatures."""
    return docs.withColumn("signature", sketch.signature(text))
