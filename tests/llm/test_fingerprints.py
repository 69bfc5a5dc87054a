"""Tests that the differences recovered from fingerprints match the set difference of the paragraphs."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallylake.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    fingerprint,
    paragraph_digests,
    reconcile_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df


def lines(paragraph_ids) -> str:
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def compared(spark, pairs):
    versions_df = with_conflicting_columns(
        create_df(spark, pairs, "old string, new string"), "cell digest width"
    )
    digests_df = versions_df.withColumns(
        {f"{name}_digests": paragraph_digests(name) for name in ("old", "new")}
    )
    fingerprints_df = digests_df.withColumns(
        {
            f"{name}_print": fingerprint(col(f"{name}_digests"))
            for name in ("old", "new")
        }
    )
    fingerprints, digests = (
        [col(f"old_{suffix}"), col(f"new_{suffix}")] for suffix in ("print", "digests")
    )
    return fingerprints_df.withColumns(
        {
            "first_try": compare_fingerprints(*fingerprints),
            "outcome": reconcile_fingerprints(*fingerprints, *digests),
        }
    ).collect()


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = Random(0)
    sizes = [5, 30, 200] * 25
    pairs = [
        tuple(
            lines(rng.choices(range(max_size), k=rng.randrange(max_size)))
            for _ in range(2)
        )
        for max_size in sizes
    ]
    pairs += [
        (old_text, new_text)
        for old_text in EDGE_CASE_TEXTS
        for new_text in EDGE_CASE_TEXTS[:4]
    ]
    pairs += [
        (lines(range(20_000)), lines(range(3, 20_002))),
        (lines(range(3000)), None),
    ]
    rows = compared(spark, pairs)
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = (
            {line.strip() for line in (text or "").split("\n")} - {""}
            for text in (row.old, row.new)
        )
        assert row.outcome.removed == sorted(
            set(row.old_digests) - set(row.new_digests)
        )
        assert row.outcome.added == sorted(set(row.new_digests) - set(row.old_digests))
        assert row.outcome.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_print == row.new_print) == (old == new) and len(
            row.old_print
        ) < 2600
        assert row.first_try == (
            row.outcome if row.outcome.width == DEFAULT_WIDTH else None
        )
    assert {row.outcome.width for row in rows} >= {16, 64, 4096}


def test_fingerprints_alone_recover_small_edit_in_long_text(spark):
    (row,) = compared(spark, [(lines(range(5000)), lines(range(2, 5001)))])
    assert (len(row.first_try.removed), len(row.first_try.added)) == (2, 1)


def test_compare_returns_null_for_mismatched_widths_or_null_input(spark):
    narrow, wide = (
        fingerprint(paragraph_digests(lit("text")), width) for width in (4, 8)
    )
    comparisons = compare_fingerprints(narrow, wide), compare_fingerprints(
        narrow, lit(None).cast("string")
    )
    assert spark.range(1).select(*comparisons).first() == (None, None)


def test_empty_input(spark):
    assert compared(spark, []) == []
