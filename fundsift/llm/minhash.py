"""Compact MinHash fingerprints for estimating the Jaccard similarity of document shingles.

Uses one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava,
2017), keeping only the low bits of each bin (Li and König, 2010). Implemented as a single column
expression, with no Python UDFs or shuffles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fundsift.llm.lambdas import let

_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins`` values of ``bits`` bits, packed into an array of longs.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, so null, empty and blank texts match each other and no other text.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bins and bits must be powers of two, and bits at most 32")
        if self.bins * self.bits < 64:
            raise ValueError("a fingerprint needs at least 64 bits")

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts, lambda i: xxhash64(F.slice(words, i, self.shingle_words))
        )

    def _bin(self, hash_value: Column) -> Column:
        """Map a hash's top bits to a bin index, preserving signed hash order."""
        return (
            shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _bins_skipped(
        self, hashes: Column, hash_value: Column, index: Column
    ) -> Column:
        """Count empty bins between a sorted hash and its predecessor; -1 if they share a bin."""
        return (
            self._bin(hash_value)
            - coalesce(self._bin(get(hashes, index - 1)), lit(-1))
            - 1
        )

    def _minima(self, hashes: Column) -> Column:
        return F.filter(hashes, lambda x, i: self._bins_skipped(hashes, x, i) >= 0)

    def _by_bin(self, minima: Column) -> Column:
        """Return the minima indexed by bin, with null for empty bins."""

        def pad_with_nulls(min_hash: Column, index: Column) -> Column:
            gap = self._bins_skipped(minima, min_hash, index)
            return concat(array_repeat(lit(None).cast("bigint"), gap), array(min_hash))

        return flatten(transform(minima, pad_with_nulls))

    def _value(self, minima: Column, by_bin: Column, bin_id: Column) -> Column:
        """Compute a bin's value from its minimum or, if empty, from the first non-empty bin probed.

        Each bin has its own probe sequence: a few hashed probes, then all bins in hash order.
        """
        probes = (pmod(F.hash(bin_id, lit(-1 - i)), self.bins) for i in range(_PROBES))
        fallbacks = transform(
            minima, lambda x: struct(F.hash(bin_id, self._bin(x)), x.alias("least"))
        )
        min_hash = coalesce(
            *(get(by_bin, probe) for probe in (bin_id, *probes)),
            array_min(fallbacks)["least"]
        )
        # Salt with the bin index so bins that reuse a value do not have correlated collisions.
        return xxhash64(bin_id, min_hash).bitwiseAND((1 << self.bits) - 1)

    def _packed(self, minima: Column, by_bin: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bin(acc: Column, bin_id: Column) -> Column:
            return shiftleft(acc, self.bits).bitwiseOR(
                self._value(minima, by_bin, bin_id)
            )

        def pack_long(start: Column) -> Column:
            return aggregate(
                sequence(start, start + (bins_per_long - 1)), expr("0L"), append_bin
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)), pack_long
        )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a whole text."""
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        minima = let(sort_array(let(words, self._shingle_hashes)), self._minima)
        return let(
            minima,
            lambda mins: let(
                self._by_bin(mins), lambda by_bin: self._packed(mins, by_bin)
            ),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from matching bins, correcting for collisions."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatches(a: Column, b: Column) -> Column:
            diff = a.bitwiseXOR(b)
            for power in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(shiftrightunsigned(diff, 1 << power))
            return bit_count(diff.bitwiseAND(low_bit_mask) if self.bits > 1 else diff)

        mismatches_per_long = zip_with(left, right, count_mismatches)
        mismatches = aggregate(mismatches_per_long, lit(0), lambda acc, x: acc + x)
        similarity = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(similarity < 0, 0.0).otherwise(similarity)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add or replace the ``fingerprint`` column.

    It depends only on ``text``, so duplicate rows and null IDs need no special handling.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(col("text")))
