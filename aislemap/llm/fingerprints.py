"""Bottom-k sketches of word shingles (Broder, 1997), from built-in functions alone.

A sketch is the ``k`` smallest distinct hashes of a text's shingles, in ascending order. It is a
uniform sample of them, and it is the whole set if it has fewer than ``k``. Sketches of parts merge
into exactly the sketch of the union, and estimates are off by about ``1 / sqrt(k)``. Sketches that
meet must have been made with the same ``k`` and shingle width.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aislemap.llm.columns import bind_once
from aislemap.operators.groups import top_per_group

SKETCH_SIZE = 128
SHINGLES_PER_PART = 2048
HASH_RANGE = 2.0**63


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """The sketch of a text's runs of ``width`` lower-cased words, split at white space.

    A text with fewer words is one shingle, and one that is null or has no word has an empty sketch.
    A long text is sketched part by part, so that only ``k`` hashes are carried along.
    """
    if k < 2 or width < 1:
        raise ValueError("k must be at least 2, and width at least 1")

    def of_words(words: Column) -> Column:
        last = greatest(size(words) - width, lit(0))

        def shingle(i: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*[get(words, i + j) for j in range(width)]), 1
            )

        def add_part(so_far: Column, first: Column) -> Column:
            places = sequence(first, F.least(first + SHINGLES_PER_PART - 1, last))
            return merge(
                so_far,
                _hashes_in_covered_range(transform(places, shingle), so_far, k),
                k,
            )

        firsts = sequence(lit(0), last, lit(SHINGLES_PER_PART))
        return when(size(words) > 0, aggregate(firsts, _empty_sketch(), add_part))

    words = F.filter(split(lower(text), r"(?U)\s+"), lambda word: word != "")
    return coalesce(
        bind_once(transform(words, lambda word: xxhash64(word)), of_words),
        _empty_sketch(),
    )


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two shingle sets. A null sketch is an empty one."""
    both = concat(coalesce(a, _empty_sketch()), coalesce(b, _empty_sketch()))
    return F.slice(sort_array(array_distinct(both)), 1, k)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the size of the sketched set; exact below ``k`` (Beyer et al., 2007)."""
    estimate = (k - 1) * HASH_RANGE / (get(hashes, k - 1) + 1.0)
    return coalesce(estimate, array_size(hashes).cast("double"), lit(0.0))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Two empty sets are alike: 1."""
    return _overlap_ratio(a, b, k, lambda n_a, n_b, n_both: n_a + n_b - n_both)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the share of the set ``a`` that is in ``b``. The empty set is in every set: 1.

    It is null if ``b`` is so much larger that its sketch can tell of no shingle of ``a``.
    """
    return _overlap_ratio(a, b, k, lambda n_a, n_b, n_both: n_a)


def to_hex(hashes: Column) -> Column:
    """A sketch as text, with 16 hexadecimal digits for each hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(fingerprint: Column) -> Column:
    """The inverse of ``to_hex``."""
    digits = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(digits, lambda value: conv(value, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Add the ``sketch`` of every whole ``text``, its ``fingerprint`` and its ``n_shingles``.

    Every row is treated alone, whatever its id, and equal texts get equal fingerprints. A text that
    is null or has no word gets an empty sketch, an empty fingerprint and 0.
    """
    hashes = col("sketch")
    return docs.withColumn("sketch", sketch(col("text"), k, width)).withColumns(
        {
            "fingerprint": to_hex(hashes),
            "n_shingles": estimate_distinct_shingles(hashes, k),
        }
    )


def compare_texts(
    rows: DataFrame, others: Sequence[str], k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Fingerprint ``text``, and replace each of the text columns ``others`` by how it compares.

    Each becomes a struct of its own ``fingerprint`` and ``n_shingles``, its ``resemblance`` to
    ``text``, and the ``containment`` of ``text`` in it.
    """

    def compared(other: Column) -> Column:
        return struct(
            to_hex(other).alias("fingerprint"),
            estimate_distinct_shingles(other, k).alias("n_shingles"),
            resemblance(col("sketch"), other, k).alias("resemblance"),
            containment(col("sketch"), other, k).alias("containment"),
        )

    results = {
        name: bind_once(sketch(col(name), k, width), compared) for name in others
    }
    return fingerprint_documents(rows, k, width).withColumns(results)


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` of all rows with the same ``keys``, such as a book's or a source's.

    Null is a key like any other. A group may be of any size: its last task gets at most ``k``
    hashes from each of the others.
    """
    hashes = parts.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    )
    least = top_per_group(hashes.distinct(), ["key"], [asc_nulls_last("hash")], k)
    merged = least.groupBy("key").agg(sort_array(collect_list("hash")).alias("sketch"))
    return merged.select("key.*", "sketch")


def _empty_sketch() -> Column:
    return array().cast("array<bigint>")


def _hashes_in_covered_range(hashes: Column, other: Column, k: int) -> Column:
    """The hashes in the range of which the sketch ``other`` knows all of its set's."""
    limit = get(other, k - 1)
    return when(limit.isNull(), hashes).otherwise(
        F.filter(hashes, lambda value: value <= limit)
    )


def _overlap_ratio(
    a: Column, b: Column, k: int, whole: Callable[..., Column]
) -> Column:
    """The common hashes as a share of ``whole``, within the range that both sketches cover."""
    a = coalesce(a, _empty_sketch())
    b = coalesce(b, _empty_sketch())
    n_a = size(_hashes_in_covered_range(a, b, k))
    n_b = size(_hashes_in_covered_range(b, a, k))
    share = bind_once(
        size(array_intersect(a, b)), lambda n: try_divide(n, whole(n_a, n_b, n))
    )
    return coalesce(share, when(size(a) == 0, 1.0))
