"""Paragraph-level diff between two versions of a corpus, without shuffling the document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    xxhash64,
)

from tallylake.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    fingerprint,
    paragraph_digests,
    reconcile_fingerprints,
)
from tallylake.operators.lookup import broadcast_if_small, lookup_join
from tallylake.sources.scratch import materialize


def diff_corpus_versions(
    old_df: DataFrame, new_df: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return ``removed`` and ``added`` digests, ``likeness`` and the ``width`` used, per ``doc_id`` in either version.

    The first pass joins fingerprints of bounded size. Only documents that differ too much to decode are read again,
    and their full digest lists are joined to retry with wider tables.

    Missing documents and null texts are treated as empty. For duplicate ids, the text with the highest hash is used.
    Rows with a null id cannot be matched and are ignored, as are other columns. Empty inputs give an empty result.
    """
    versions = {"old": _select_texts(old_df), "new": _select_texts(new_df)}
    fingerprints_df = _pair_versions(
        versions, lambda text: fingerprint(paragraph_digests(text), width)
    )
    compared_df = materialize(
        fingerprints_df.select(
            "doc_id", compare_fingerprints(col("old"), col("new")).alias("outcome")
        ),
        "compared",
    )

    failed_ids_df = broadcast_if_small(
        compared_df.filter(isnull("outcome")).select("doc_id")
    )
    retry_versions = {
        name: lookup_join(df, {"doc_id": failed_ids_df}, "semi")
        for name, df in versions.items()
    }
    fingerprint_cols = {
        f"{name}_print": fingerprint(col(name), width) for name in versions
    }
    digests_df = _pair_versions(retry_versions, paragraph_digests).withColumns(
        fingerprint_cols
    )
    retried_df = digests_df.select(
        "doc_id",
        reconcile_fingerprints(*map(col, [*fingerprint_cols, *versions])).alias(
            "outcome"
        ),
    )
    return (
        compared_df.filter(isnotnull("outcome"))
        .union(retried_df)
        .select("doc_id", "outcome.*")
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")


def _pair_versions(
    versions: dict[str, DataFrame], summarize: Callable[[Column], Column]
) -> DataFrame:
    """Full outer join the versions on ``doc_id``, with each text summary in a column named after its version."""
    old_df, new_df = (
        df.groupBy("doc_id").agg(
            max_by(summarize(col("text")), xxhash64("text")).alias(name)
        )
        for name, df in versions.items()
    )
    coalesced_cols = {name: coalesce(name, summarize(lit(""))) for name in versions}
    return old_df.join(new_df, "doc_id", "full").withColumns(coalesced_cols)
