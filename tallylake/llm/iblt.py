"""Invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011) as column expressions.

A table has three rows of ``width`` cells, and each digest is hashed to one cell per row. A cell stores the count of
its digests, their XOR, and the XOR of their checksums. Tables are stored as sorted arrays of non-empty cells.
Subtracting one table from another cancels the shared digests, and the rest can be recovered by iterative peeling.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

NUM_HASHES = 3
# Peeling takes O(log n) rounds for n digests. Exceeding this limit is treated as a decoding failure.
MAX_PEEL_ROUNDS = 16

_CELL_FIELDS = {"cell": "int", "count": "int", "digest": "bigint", "checksum": "bigint"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def build_table(digests: Column, width: Column) -> Column:
    """Build a table from an array of distinct digests."""
    return _sum_by_cell(
        _build_cell_entries(
            transform(digests, lambda digest: _make_signed_digest(digest, lit(1))),
            width,
        )
    )


def subtract(table: Column, other: Column) -> Column:
    return _sum_by_cell(concat(table, _negate_counts(other)))


def peel(table: Column, width: Column) -> Column:
    """Decode a table into a struct of the ``found`` digests, each with ``count`` 1 or -1, and a ``complete`` flag."""

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            remaining = _sum_by_cell(
                concat(
                    state["rest"],
                    _build_cell_entries(_negate_counts(pure_digests), width),
                )
            )
            final_state = state.withField("moving", lit(False))
            return when(size(pure_digests) == 0, final_state).otherwise(
                _make_peel_state(remaining, concat(state["found"], pure_digests))
            )

        pure_cells = F.filter(state["rest"], _is_pure_cell)
        pure_digests = transform(
            pure_cells, lambda cell: _make_signed_digest(cell["digest"], cell["count"])
        )
        return when(
            state["moving"], let(_deduplicate_digests(pure_digests), remove_digests)
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        return struct(
            state["found"].alias("found"), (size(state["rest"]) == 0).alias("complete")
        )

    empty_digests = array().cast("array<struct<digest: bigint, count: int>>")
    return aggregate(
        array_repeat(lit(0), MAX_PEEL_ROUNDS),
        _make_peel_state(table, empty_digests),
        peel_round,
        finalize,
    )


def serialize_table(table: Column, width: Column) -> Column:
    """Serialize a table as its width followed by each cell's ``cell,count,digest,checksum``, semicolon-separated."""
    cells = transform(
        table, lambda cell: concat_ws(",", *(cell[name] for name in _CELL_FIELDS))
    )
    return concat_ws(";", width, cells)


def deserialize_table(text: Column) -> tuple[Column, Column]:
    """Parse the output of ``serialize_table`` into ``(table, width)``."""

    def parse_cell(values: Column) -> Column:
        return _make_cell(
            *(
                values[index].cast(data_type)
                for index, data_type in enumerate(_CELL_FIELDS.values())
            )
        )

    cells = transform(
        F.filter(split(text, ";"), lambda _, index: index > 0),
        lambda cell: split(cell, ","),
    )
    return transform(cells, parse_cell), substring_index(text, ";", 1).cast("int")


def _make_cell(*values: Column) -> Column:
    return struct(*(value.alias(name) for value, name in zip(values, _CELL_FIELDS)))


def _make_signed_digest(digest: Column, count: Column) -> Column:
    return struct(digest.alias("digest"), count.alias("count"))


def _make_peel_state(remaining: Column, found: Column) -> Column:
    return struct(
        remaining.alias("rest"), found.alias("found"), lit(True).alias("moving")
    )


def _negate_counts(entries: Column) -> Column:
    return transform(entries, lambda entry: entry.withField("count", -entry["count"]))


def _is_pure_cell(cell: Column) -> Column:
    return (F.abs(cell["count"]) == 1) & (cell["checksum"] == xxhash64(cell["digest"]))


def _build_cell_entries(signed_digests: Column, width: Column) -> Column:
    def build_row_entries(row: int) -> Column:
        def build_entry(item: Column) -> Column:
            cell = pmod(F.hash(item["digest"], lit(row)), width) * NUM_HASHES + row
            return _make_cell(
                cell, item["count"], item["digest"], xxhash64(item["digest"])
            )

        return transform(signed_digests, build_entry)

    return concat(*map(build_row_entries, range(NUM_HASHES)))


def _deduplicate_digests(signed_digests: Column) -> Column:
    """Deduplicate digests by sorting, because ``array_distinct`` takes quadratic time on structs."""

    def drop_adjacent_duplicates(sorted_digests: Column) -> Column:
        return F.filter(
            sorted_digests,
            lambda item, index: ~item["digest"].eqNullSafe(
                get(sorted_digests, index - 1)["digest"]
            ),
        )

    return let(sort_array(signed_digests), drop_adjacent_duplicates)


def _sum_by_cell(entries: Column) -> Column:
    def add_entry(acc: Column, entry: Column) -> Column:
        xors = (acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum"))
        return _make_cell(acc["cell"], acc["count"] + entry["count"], *xors)

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, index: Column) -> Column:
            return when(
                entry["cell"] == get(sorted_entries, index + 1)["cell"], 0
            ).otherwise(index + 1)

        def sum_slice(start: Column, end: Column) -> Column:
            first = get(sorted_entries, start)
            total = aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1), first, add_entry
            )
            return when(end == start + 1, first).otherwise(total)

        def sum_slices(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, index: sum_slice(
                    coalesce(get(ends, index - 1), lit(0)), end
                ),
            )

        return let(array_remove(transform(sorted_entries, mark_run_end), 0), sum_slices)

    totals = let(sort_array(entries), sum_runs)
    return F.filter(
        totals,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )
