"""Connected components by randomised contraction (after Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, every task finds the components of its own chunk of edges, and every node is merged into the
node with the smallest hash that any task connected it to. This removes at least a constant fraction of the nodes
regardless of graph topology, so even a long chain needs only O(log n) iterations, each over a smaller graph than
the previous one. The last iteration is the one whose edges fit in a single chunk.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64
from pyspark.sql.types import LongType

from tallylake.functions.columns import named
from tallylake.operators.lookup import lookup_join
from tallylake.schemas import build_schema
from tallylake.sources.scratch import materialize, materialize_with_count

# Approximate number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_CHUNK_SETTING = "spark.tallylake.shareEdges"
DEFAULT_EDGES_PER_CHUNK = 1_000_000


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node`` of an undirected edge list with its ``component``, labelled by an arbitrary member."""
    edges_per_chunk = int(
        df.sparkSession.conf.get(EDGES_PER_CHUNK_SETTING, str(DEFAULT_EDGES_PER_CHUNK))
    )
    edges_df, edge_count = materialize_with_count(
        _distinct_edges(df, src_col, dst_col), "edges"
    )
    merge_dfs: list[DataFrame] = []
    while True:
        num_chunks = max(ceil(edge_count / edges_per_chunk), 1)
        merge_dfs.append(
            materialize(
                _choose_merges(
                    edges_df.coalesce(num_chunks), edges_per_chunk, seed=len(merge_dfs)
                ),
                "merges",
            )
        )
        if num_chunks == 1:
            break
        edges_df, edge_count = materialize_with_count(
            _contract_edges(edges_df, merge_dfs[-1]), "edges"
        )

    components_df = merge_dfs.pop()
    for merge_df in reversed(merge_dfs):
        resolved_df = lookup_join(
            merge_df, {"component": components_df.toDF("component", "final")}
        )
        components_df = materialize(
            resolved_df.select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    return components_df


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return df.select(
        *named(low=least(src_col, dst_col), high=greatest(src_col, dst_col))
    ).distinct()


def _chunk_edges(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.Table]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= edges_per_chunk:
            yield pa.Table.from_batches(chunk)
            chunk = []
    if chunk:
        yield pa.Table.from_batches(chunk)


def _choose_merges(edges_df: DataFrame, edges_per_chunk: int, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each chunk of edges, map every node to the node with the smallest hash in its local component."""
        for chunk in _chunk_edges(batches, edges_per_chunk):
            endpoints = (
                pa.chunked_array(chunk["low"].chunks + chunk["high"].chunks)
                .combine_chunks()
                .dictionary_encode()
            )
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [chunk["low_hash"], chunk["high_hash"]]
            )
            hash_order = np.argsort(hashes)
            src, dst = np.split(np.argsort(hash_order)[endpoints.indices], 2)

            parent = np.arange(len(hash_order))
            while (parent[src] != parent[dst]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[src], parent[dst]),
                    np.minimum(parent[src], parent[dst]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "hash": hashes[hash_order][parent],
                    "leader": nodes.take(parent),
                }
            )

    node_type = edges_df.schema["low"].dataType
    hashed_df = edges_df.withColumns(
        {
            f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
            for endpoint in ("low", "high")
        }
    )
    local_roots_df = hashed_df.mapInArrow(
        find_local_roots,
        build_schema(node=node_type, hash=LongType(), leader=node_type),
    )
    return local_roots_df.groupBy("node").agg(
        F.min(struct("hash", "leader"))["leader"].alias("component")
    )


def _contract_edges(edges_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    relabelled_df = lookup_join(
        edges_df,
        {
            "low": merge_df.toDF("low", "new_low"),
            "high": merge_df.toDF("high", "new_high"),
        },
        "inner",
    )
    return _distinct_edges(
        relabelled_df.filter(col("new_low") != col("new_high")), "new_low", "new_high"
    )
