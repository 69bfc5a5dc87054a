"""Document fingerprints that say which paragraphs differ between two versions, in DataFrame functions alone.

A fingerprint is an invertible Bloom lookup table of the digests of a text's paragraphs. Its size is bounded by its
width, however long the text. A paragraph is a line that is not blank, without its outer white space. Paragraphs
count as a set, so their order and their repeats do not matter. Null is the empty text. Every function works row by
row, so nothing is shuffled, and repeated rows, other columns and empty tables need no care.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallylake.llm import iblt

# About 30 differing paragraphs can be recovered at this width.
DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
# Only filled cells take room, so a table may be far wider than any text has paragraphs.
MAX_WIDTH = WIDTH_GROWTH_FACTOR**14

_WHITESPACE_CHARS = " \t\r\f\v"


def paragraphs(text: Column | str) -> Column:
    lines = split(coalesce(text, lit("")), "\n")
    return array_remove(
        transform(lines, lambda line: btrim(line, lit(_WHITESPACE_CHARS))), ""
    )


def paragraph_digests(text: Column | str) -> Column:
    """The distinct 64-bit digests of the paragraphs."""
    return array_distinct(
        transform(paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(digests: Column, width: int = DEFAULT_WIDTH) -> Column:
    """The fingerprint of ``paragraph_digests`` as a text that can be stored. Equal texts have equal fingerprints."""
    return iblt.serialize_table(iblt.build_table(digests, lit(width)), lit(width))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """What two fingerprints alone tell: a struct of ``removed`` and ``added`` digests, ``likeness`` and ``width``.

    The likeness is the share of all distinct paragraphs that both versions have, and 1 if neither has any. The
    struct is null if a fingerprint is null, if the widths differ, or if too many paragraphs differ for the width.
    """
    (old_table, width), (new_table, new_width) = iblt.deserialize_table(
        old
    ), iblt.deserialize_table(new)
    return when(width == new_width, _decode_difference(old_table, new_table, width))


def reconcile_fingerprints(
    old: Column, new: Column, old_digests: Column, new_digests: Column
) -> Column:
    """Like ``compare``, but where that fails, ever wider tables are built from the digests until one succeeds."""

    def retry(outcome: Column, width: Column) -> Column:
        return coalesce(
            outcome,
            _decode_difference(
                iblt.build_table(old_digests, width),
                iblt.build_table(new_digests, width),
                width,
            ),
        )

    _, failed_width = iblt.deserialize_table(old)
    widths = [
        width
        for power in range(1, 32)
        if (width := WIDTH_GROWTH_FACTOR**power) <= MAX_WIDTH
    ]
    wider = F.filter(lit(widths), lambda width: width > coalesce(failed_width, lit(0)))
    return aggregate(wider, compare_fingerprints(old, new), retry)


def _decode_difference(old_table: Column, new_table: Column, width: Column) -> Column:
    def from_tables(given: Column) -> Column:
        def describe(peeled: Column) -> Column:
            removed, added = (
                _digests_with_count(peeled["found"], count) for count in (1, -1)
            )
            old_size = (
                aggregate(
                    given["old"]["count"], lit(0), lambda total, count: total + count
                )
                / iblt.NUM_HASHES
            )
            likeness = coalesce(
                try_divide(old_size - size(removed), old_size + size(added)), lit(1.0)
            )
            parts = {
                "removed": removed,
                "added": added,
                "likeness": likeness,
                "width": given["width"],
            }
            return when(
                peeled["complete"],
                struct(*(part.alias(name) for name, part in parts.items())),
            )

        return iblt.let(
            iblt.peel(iblt.subtract(given["old"], given["new"]), given["width"]),
            describe,
        )

    return iblt.let(
        struct(old_table.alias("old"), new_table.alias("new"), width.alias("width")),
        from_tables,
    )


def _digests_with_count(found: Column, count: int) -> Column:
    return sort_array(F.filter(found, lambda each: each["count"] == count)["digest"])
