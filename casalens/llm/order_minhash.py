"""Order MinHash (Marçais et al., 2019): fingerprints sensitive to edit distance, not just shared content.

Each k-mer is tagged with its occurrence number so that repeats are counted. Each signature coordinate selects the
smallest few tagged k-mers under its own permutation, sorts them by text position and hashes the resulting tuple. Two
texts match on a coordinate only if they contain those k-mers in the same order.

Each permutation reads the hash ring from a different starting point. Every permutation is uniformly random, and the
ring only needs to be sorted once. Only built-in column functions are used, so there is no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casalens.llm.corpus import words
from casalens.llm.sorted_arrays import count_below, let

# Pack each k-mer into a long (hash in the high bits, position in the low bits) to avoid sorting structs.
POSITION_BITS = 30
HEX_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of `coordinates` hashes, each covering `tuple_size` k-mers.

    A k-mer is `k` words, or `k` characters if `by_characters` is set.
    """

    k: int = 2
    tuple_size: int = 2
    coordinates: int = 64
    by_characters: bool = False
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.coordinates) < 1:
            raise ValueError("k, tuple_size and coordinates must be at least 1.")

    def fingerprint(self, text: Column) -> Column:
        """Compute the signature of the full text as `HEX_DIGITS` hex digits per coordinate, treating null as empty."""
        tokens = (
            F.split(F.coalesce(text, F.lit("")), "")
            if self.by_characters
            else words(text)
        )
        ring = let(let(tokens, self._sorted_kmers), _rehash_by_occurrence)
        return F.lower(F.array_join(let(ring, self._coordinates), ""))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching fingerprint coordinates: 1 for identical texts, near 0 for unrelated ones."""
        width = F.lit(HEX_DIGITS)
        starts = F.sequence(F.lit(1), width * self.coordinates, width)

        def find_matches(pair: Column) -> Column:
            return F.filter(
                starts,
                lambda start: pair[0].substr(start, width)
                == pair[1].substr(start, width),
            )

        return F.size(let(F.array(left, right), find_matches)) / self.coordinates

    def _sorted_kmers(self, tokens: Column) -> Column:
        """Return packed k-mers sorted by hash. A text with fewer than `k` tokens yields a single k-mer."""
        positions = F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0)))

        def encode_kmer(position: Column) -> Column:
            kmer_tokens = [
                F.get(tokens, position),
                *(F.get(tokens, position + offset) for offset in range(1, self.k)),
            ]
            return _pack(F.xxhash64(F.lit(self.seed), *kmer_tokens), position)

        return F.sort_array(F.transform(positions, encode_kmer))

    def _coordinates(self, ring: Column) -> Column:
        origins = [
            (2 * i + 1) * 2**63 // self.coordinates - 2**63
            for i in range(self.coordinates)
        ]

        def hash_ordered_tuple(start: Column) -> Column:
            min_kmers = F.array(
                *(
                    F.get(ring, (start + offset) % F.size(ring))
                    for offset in range(self.tuple_size)
                )
            )
            unpacked = F.transform(
                min_kmers,
                lambda kmer: F.struct(
                    _unpack_position(kmer), _unpack_hash(kmer).alias("kmer")
                ),
            )
            digest = F.shiftrightunsigned(
                F.xxhash64(F.sort_array(unpacked).kmer), 64 - 4 * HEX_DIGITS
            )
            return F.lpad(F.hex(digest), HEX_DIGITS, "0")

        origin_array = F.expr(f"array({', '.join(f'{origin}L' for origin in origins)})")
        return F.transform(
            origin_array,
            lambda origin: let(count_below(ring, origin), hash_ordered_tuple),
        )


def fingerprint_documents(
    docs: DataFrame,
    hasher: OrderMinHash = OrderMinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add or replace `output_col` with the fingerprint of the full text in `text_col`.

    Identical texts have identical fingerprints. Null and empty texts share a fingerprint, as do blank texts when
    using word k-mers. Repeated k-mers are distinguished by occurrence number, and a text of n tokens costs
    O(n log n). Duplicate rows are kept, other columns pass through, and empty input returns an empty DataFrame.
    """
    return docs.withColumn(output_col, hasher.fingerprint(F.col(text_col)))


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash sorted k-mers with their occurrence numbers and re-sort. First occurrences keep their original hash."""

    def rehash_kmer(kmer: Column, index: Column) -> Column:
        occurrence = index - count_below(kmers, _unpack_hash(kmer))
        is_repeat = F.get(kmers, index - 1) >= _unpack_hash(kmer)
        return F.when(
            is_repeat,
            _pack(F.xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)),
        ).otherwise(kmer)

    return F.sort_array(F.transform(kmers, rehash_kmer))


def _pack(hash_value: Column, position: Column) -> Column:
    return _unpack_hash(hash_value).bitwiseOR(position)


def _unpack_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(-(2**POSITION_BITS))


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**POSITION_BITS - 1)
