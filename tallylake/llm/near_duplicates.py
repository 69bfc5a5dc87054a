"""Cluster near-duplicate documents using LSH on banded DartMinHash signatures, followed by exact verification.

1. Exact duplicates are linked to one representative, and only that representative is processed further.
2. Representatives whose signatures match in a band form a bucket. Buckets with the same smallest id (the pivot)
   mostly contain the same documents, so they are merged into one candidate group.
3. Groups are split into blocks of bounded size. Each task computes exact similarities for one block plus the pivot
   and returns a spanning forest instead of all pairs. This resolves small groups and connects most of a large one.
4. In a large group, members outside the largest class are compared with all members, one tile at a time. Members
   with too little shingle weight in common with other classes are pruned first, which rules out documents that
   merely share a passage.

Bucket sizes are not capped, so every similar pair that shares a band ends up in the same class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallylake.functions.columns import named
from tallylake.llm.arrays import (
    CHUNK_BYTES,
    chunks,
    lengths_to_offsets,
    iter_row_chunks,
    text_udf,
)
from tallylake.llm.dart_minhash import compute_band_keys, compute_signatures
from tallylake.llm.shingles import (
    TOLERANCE,
    WeightedSets,
    find_shared_elements,
    find_spanning_links,
    compute_weighted_shingles,
)
from tallylake.operators.components import connected_components
from tallylake.operators.lookup import broadcast_if_small, lookup_join
from tallylake.session import get_shuffle_partitions
from tallylake.sources.scratch import materialize, materialize_with_count

_SIGNATURE_SCHEMA = "weight double, size long, buckets array<long>"
_SIGNATURE_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    # Approximate limits on documents and bytes per block. Whichever is reached first applies.
    block_docs: int = 256
    block_bytes: int = 2 << 20

    @property
    def miss_chance(self) -> float:
        """Probability that a pair exactly at the threshold shares no band: 5 in 100,000 with the defaults."""
        return (1 - self.threshold**self.rows_per_band) ** self.bands


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of similar texts.

    Two texts are similar if the Jaccard similarity of their word shingles, either weighted by frequency or unweighted,
    meets the threshold. A copy that only repeats some of its lines is therefore still a duplicate.

    Null text is treated as empty, and texts without words match only identical texts. Rows with the same id count as
    one document, which can be linked through any of its texts. Rows with a null id get a null ``class_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    sketches = _compute_sketches(docs, config)
    classified = lookup_join(
        sketches.select("doc_id"),
        {"doc_id": _find_linked_classes(docs, sketches, config)},
    )
    return classified.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each class of ``find_duplicate_classes``.

    If several rows share that id, one is kept per distinct text. Rows with a null id are always kept.
    """
    sketches = _compute_sketches(docs, config)
    duplicates = _find_linked_classes(docs, sketches, config).filter(
        col("doc_id") != col("class_id")
    )
    retained_docs = _filter_by_ids(
        docs, broadcast_if_small(duplicates.select("doc_id")), "anti"
    )
    repeated_ids = broadcast_if_small(
        sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id").dropna()
    )
    if repeated_ids.isEmpty():
        return retained_docs
    deduplicated = _filter_by_ids(retained_docs, repeated_ids, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return _filter_by_ids(retained_docs, repeated_ids, "anti").union(deduplicated)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the ``digest``, ``weight``, ``size`` and LSH ``buckets`` of each row's text.

    Each row also gets a unique ``serial`` and a ``load``, the bytes it counts toward a block's limit. ``size`` is the
    number of distinct shingles. A band has a second bucket only if repeated shingles change its key.
    """

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_weighted_shingles(
            texts.to_pylist(), config.shingle_words
        )
        signature_pair = compute_signatures(
            shingle_sets, config.bands * config.rows_per_band
        )
        weighted_keys, capped_keys = (
            compute_band_keys(signatures, config.bands) for signatures in signature_pair
        )
        is_distinct = np.hstack(
            [np.ones_like(weighted_keys, bool), capped_keys != weighted_keys]
        )
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets(is_distinct.sum(axis=1)),
            np.hstack([weighted_keys, capped_keys])[is_distinct],
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.totals(), shingle_sets.sizes, buckets],
            ["weight", "size", "buckets"],
        )

    sketch_col = text_udf(
        docs.sparkSession, sketch_texts, _SIGNATURE_SCHEMA, _SIGNATURE_CHUNK_BYTES
    )("text")
    load = greatest(octet_length("text"), lit(config.block_bytes // config.block_docs))
    hashed_docs = _select_texts(docs).select(
        "doc_id", *named(digest=unhex(sha2("text", 256)), load=load, signed=sketch_col)
    )
    sketches = hashed_docs.select(
        "doc_id",
        "digest",
        "load",
        "signed.*",
        monotonically_increasing_id().alias("serial"),
    )
    return materialize(sketches, "sketches")


def _find_linked_classes(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for the documents with at least one exact or near-duplicate link."""
    sketches = sketches.filter(col("doc_id").isNotNull())
    row_digests = sketches.select("digest", struct("doc_id", "serial").alias("row"))
    digest_groups = row_digests.groupBy("digest").agg(
        *named(first=F.min("row"), rows=count("*"))
    )
    duplicated_rows = lookup_join(
        row_digests,
        {"digest": materialize(digest_groups.filter("rows > 1"), "copied")},
        "inner",
    )
    exact_links = materialize(
        duplicated_rows.filter("row != first").select(
            "row.*", col("first.doc_id").alias("other")
        ),
        "copies",
    )

    members = _build_candidate_groups(
        sketches.join(
            broadcast_if_small(exact_links.select("serial")), "serial", "anti"
        ),
        config,
    )
    candidate_docs = _filter_by_ids(
        _select_texts(docs),
        broadcast_if_small(members.select("doc_id").distinct()),
        "semi",
    )
    texts = materialize(candidate_docs.distinct(), "suspects")
    links = materialize(
        _verify_candidates(_assign_blocks(members), texts, config).union(
            exact_links.drop("serial")
        ),
        "links",
    )
    classes = _links_to_classes(links)

    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return classes
    large_groups = lookup_join(large_groups, {"doc_id": classes}).withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    large_groups = materialize(large_groups, "crowded")
    labeled_texts = materialize(
        texts.join(
            broadcast_if_small(large_groups.select("doc_id", "class_id").distinct()),
            "doc_id",
        ),
        "owned",
    )
    tiles = _assign_tiles(
        _filter_candidates(large_groups, labeled_texts, config), config
    )
    new_links, num_new_links = materialize_with_count(
        _verify_candidates(tiles, labeled_texts.drop("class_id"), config), "links"
    )
    return _links_to_classes(links.union(new_links)) if num_new_links else classes


def _build_candidate_groups(
    representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per ``pivot`` and member, with the group's ``blocks``, ``least_weight`` and ``least_size``."""
    entries = representatives.select(
        explode("buckets").alias("bucket"), "doc_id", "load", "weight", "size"
    )
    buckets = entries.groupBy("bucket").agg(
        *named(pivot=F.min("doc_id"), members=count("*"))
    )
    shared_buckets = broadcast_if_small(buckets.filter("members > 1").drop("members"))
    members = materialize(
        lookup_join(entries, {"bucket": shared_buckets}, "inner")
        .drop("bucket")
        .distinct(),
        "members",
    )
    num_blocks = _num_splits(F.sum("load"), count("*"), config)
    agg_exprs = named(
        blocks=num_blocks, least_weight=F.min("weight"), least_size=F.min("size")
    )
    return lookup_join(
        members,
        {"pivot": materialize(members.groupBy("pivot").agg(*agg_exprs), "groups")},
        "inner",
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    all_block_ids = sequence(lit(0).cast("long"), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("pivot"), all_block_ids).otherwise(
        array(_split_index("blocks"))
    )
    return members.select(
        "pivot",
        explode(block_ids).alias("tile"),
        "doc_id",
        col("doc_id").alias("class_id"),
    )


def _filter_candidates(
    members: DataFrame, labeled_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members whose shingle overlap with other classes could meet the threshold within their group.

    ``labeled_texts`` holds the members' texts, each with its ``class_id``.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each distinct shingle of a chunk with its posting list, which is empty if it spans several classes."""
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_row_chunks(batch, "text", CHUNK_BYTES)
        ):
            shingle_sets = compute_weighted_shingles(
                chunk["text"].to_pylist(), config.shingle_words
            )
            distinct_shingles, shingle_idx, is_shared = find_shared_elements(
                shingle_sets, chunk["class_id"].to_numpy()
            )
            unshared_idx = np.flatnonzero(~is_shared[shingle_idx])
            unshared_idx = unshared_idx[np.argsort(shingle_idx[unshared_idx])]
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), shingle_sets.sizes)
            postings = pa.StructArray.from_arrays(
                [doc_ids[unshared_idx], shingle_sets.weights[unshared_idx]],
                ["doc_id", "weight"],
            )
            posting_lists = pa.ListArray.from_arrays(
                np.searchsorted(
                    shingle_idx[unshared_idx], np.arange(len(distinct_shingles) + 1)
                ),
                postings,
            )
            yield pa.record_batch(
                {"shingle": distinct_shingles.view(np.int64), "holders": posting_lists}
            )

    # Range partitioning colocates a small class in one chunk while still splitting a large one.
    # A shingle that appears in several chunks may span classes, so it is treated as shared.
    sorted_texts = labeled_texts.repartitionByRange(
        "class_id", "doc_id"
    ).sortWithinPartitions("class_id", "doc_id")
    chunk_postings = sorted_texts.mapInArrow(
        build_postings,
        "shingle long, holders array<struct<doc_id: long, weight: double>>",
    )
    shingle_counts = chunk_postings.groupBy("shingle").agg(
        *named(chunks=count("*"), holders=first("holders"))
    )
    unshared_shingles = shingle_counts.filter("chunks = 1")
    agg_exprs = named(private_weight=F.sum("weight"), private_size=count("*"))
    unshared_totals = (
        unshared_shingles.select(inline("holders")).groupBy("doc_id").agg(*agg_exprs)
    )
    single_text_ids = labeled_texts.groupBy("doc_id").count().filter("count = 1")

    def may_be_similar(measure: str) -> Column:
        max_overlap = col(measure) - zeroifnull(f"private_{measure}")
        max_jaccard = max_overlap / (
            col(measure) + greatest(col(f"least_{measure}") - max_overlap, lit(0))
        )
        return max_jaccard >= config.threshold - TOLERANCE

    members_with_totals = members.join(
        unshared_totals.join(single_text_ids, "doc_id", "semi"), "doc_id", "left"
    )
    return materialize(
        members_with_totals.filter(may_be_similar("weight") | may_be_similar("size")),
        "rivals",
    )


def _assign_tiles(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign candidates to the tiles of a comparison grid for each group.

    Grid rows partition the members outside the largest class, and grid columns partition all members.
    """
    class_stats = candidates.groupBy("pivot", "class_id").agg(
        *named(load=F.sum("load"), members=count("*"))
    )
    largest_class = F.max(struct("load", "members", "class_id"))
    grid_exprs = named(
        main_class=largest_class["class_id"],
        rows=_num_splits(
            F.sum("load") - largest_class["load"],
            F.sum("members") - largest_class["members"],
            config,
        ),
        columns=_num_splits(F.sum("load"), F.sum("members"), config),
    )
    grids = materialize(
        class_stats.groupBy("pivot").agg(*grid_exprs).filter("rows > 0"), "grids"
    )

    num_columns = col("columns")
    row_start = _split_index("rows") * col("columns")
    column_tiles = sequence(
        _split_index("columns"), col("rows") * num_columns - 1, num_columns
    )
    row_and_column_tiles = array_union(
        column_tiles, sequence(row_start, row_start + num_columns - 1)
    )
    tiles = when(col("class_id") == col("main_class"), column_tiles).otherwise(
        row_and_column_tiles
    )
    candidates_with_grid = lookup_join(candidates, {"pivot": grids}, "inner")
    return candidates_with_grid.select(
        "pivot", explode(tiles).alias("tile"), "doc_id", "class_id"
    )


def _num_splits(load: Column, num_members: Column, config: SimilarityConfig) -> Column:
    return least(ceil(load / config.block_bytes), num_members)


def _split_index(num_splits_col: str) -> Column:
    return pmod(xxhash64("doc_id", lit(num_splits_col)), col(num_splits_col))


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return links between the classes within each tile, based on the exact similarity of their texts."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        text_chunks = chunks(tile["text"].combine_chunks(), CHUNK_BYTES)
        chunk_shingles = [
            compute_weighted_shingles(chunk.to_pylist(), config.shingle_words)
            for chunk in text_chunks
        ]
        shingle_sets = WeightedSets(*map(np.concatenate, zip(*chunk_shingles)))
        links = find_spanning_links(
            shingle_sets, tile["class_id"].to_numpy(), config.threshold
        )
        id_pairs = tile["doc_id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"doc_id": id_pairs[:, 0], "other": id_pairs[:, 1]})

    # Verification is CPU-heavy per byte, so set the partition count explicitly to stop AQE from coalescing by size.
    partitioned = tiles.join(texts, "doc_id").repartition(
        get_shuffle_partitions(texts.sparkSession), "pivot", "tile"
    )
    return partitioned.groupBy("pivot", "tile").applyInArrow(
        find_tile_links, "doc_id long, other long"
    )


def _links_to_classes(links: DataFrame) -> DataFrame:
    components = connected_components(links, "doc_id", "other")
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("class_id")), "smallest"
    )
    labeled_nodes = lookup_join(components, {"component": min_ids}, "inner")
    return materialize(
        labeled_nodes.select(col("node").alias("doc_id"), "class_id"), "classes"
    )
