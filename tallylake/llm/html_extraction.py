"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts whether a node contains main text, given that its parent does. Predictions are applied top-down
from the root, so a text node is kept only if all its ancestors are. As a result, a well-written user comment is
dropped along with its comment section, while a one-word paragraph is kept along with its article.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, make_valid_utf8, xxhash64

from tallylake.llm.arrays import text_udf
from tallylake.llm.boosted_trees import BoostedTrees, fit_trees
from tallylake.llm.html_features import DomForest, name_tokens
from tallylake.llm.html_layouts import generate_synthetic_pages
from tallylake.sources.scratch import materialize
from tallylake.sources.shipping import ship_package

BLOCK_SEPARATOR = "\n\n"
NUM_SYNTHETIC_PAGES = 1500
MAX_TOKENS = 20_000

_FIT_PARTITIONS = 4
_CHUNK_BYTES = 512 << 10


@dataclass(frozen=True)
class Extractor:
    leanings: dict[str, float]
    trees: BoostedTrees

    def main_texts(self, pages: list[str]) -> list[str]:
        forest = DomForest(pages)
        is_rejected = self.trees.margins(forest.features(self.leanings)) <= 0
        is_rejected[forest.offsets[:-1]] = False
        keep_mask = (forest.over_path(is_rejected) == 0).tolist()
        texts = [
            node.text if keep else "" for node, keep in zip(forest.nodes, keep_mask)
        ]
        offsets = forest.offsets.tolist()
        return [
            BLOCK_SEPARATOR.join(filter(None, texts[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add or replace ``text`` with the main text blocks of ``html``, in document order and separated by blank lines.

    The full HTML is parsed. Character references are decoded, and whitespace and line breaks within a block are
    collapsed to a single space. Null HTML and pages without main text produce an empty string. All rows and other
    columns are preserved, and no shuffle is required.
    """

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(extractor.main_texts(chunk.to_pylist()), pa.string())

    return pages.withColumn(
        "text",
        text_udf(pages.sparkSession, extract_chunk, "string", _CHUNK_BYTES)("html"),
    )


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 5000, trees: int = 40, depth: int = 6
) -> Extractor:
    """Train an extractor on ``html`` and its main ``text``, formatted like the output of ``extract_main_text``.

    Up to ``max_pages`` rows are sampled by hash. Rows with a null in either column are ignored. Raises
    ``ValueError`` if too few rows remain.
    """
    ship_package(labelled_df.sparkSession)
    columns = [make_valid_utf8(name).alias(name) for name in ("html", "text")]
    selected_df = (
        labelled_df.select(*columns)
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .limit(max_pages)
    )
    sample_df = (
        materialize(selected_df, "pages")
        .repartition(_FIT_PARTITIONS, "html")
        .sortWithinPartitions("html")
    )

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, indices, labels in _iter_training_examples(batches):
            tokens = [
                [f"<{node.tag}>", *name_tokens(node.names)]
                for node in map(forest.nodes.__getitem__, indices)
            ]
            yield pa.record_batch(
                {"tokens": pa.array(tokens, pa.list_(pa.string())), "label": labels}
            )

    tokens_df = sample_df.mapInArrow(
        extract_tokens, "tokens array<string>, label double"
    ).select(explode("tokens"), "label")
    score_col = F.sum(2 * col("label") - 1) / (count("*") + 1)
    stats_df = (
        tokens_df.groupBy("col")
        .agg(score_col, count("*").alias("uses"))
        .filter("uses >= 3")
    )
    token_scores = {
        token: score
        for token, score, _ in stats_df.orderBy(desc("uses"), "col")
        .limit(MAX_TOKENS)
        .collect()
    }
    if not token_scores:
        raise ValueError("there are too few labelled pages to learn from")

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, indices, labels in _iter_training_examples(batches):
            rows = forest.features(token_scores)[indices]
            features = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
            )
            yield pa.record_batch({"features": features, "label": labels})

    training_df = sample_df.mapInArrow(
        extract_features, "features array<float>, label double"
    )
    training_df = training_df.coalesce(_FIT_PARTITIONS).persist()
    try:
        return Extractor(token_scores, fit_trees(training_df, trees, depth))
    finally:
        training_df.unpersist()


@lru_cache(maxsize=1)
def default_extractor(spark: SparkSession) -> Extractor:
    """Return an extractor trained on synthetic pages, for use without labelled data. Trained once per session."""
    return train_extractor(generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES))


def _iter_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[DomForest, np.ndarray, np.ndarray]]:
    """Yield ``(forest, node indices, labels)``, where each label indicates whether the node contains main text.

    Only includes nodes that contain text and whose parent either contains main text or is the root.
    """
    for batch in batches:
        for start in range(0, len(batch), 64):
            pages = batch.slice(start, 64).to_pydict()
            forest = DomForest(pages["html"])
            blocks = (set(text.split(BLOCK_SEPARATOR)) - {""} for text in pages["text"])
            blocks_by_root = dict(zip(forest.offsets.tolist(), blocks))
            is_main = [
                node.text in blocks_by_root[root]
                for node, root in zip(forest.nodes, forest.root.tolist())
            ]
            has_main_text = forest.over_subtree(is_main) > 0
            has_text = (
                forest.over_subtree([len(node.text) for node in forest.nodes]) > 0
            )
            has_main_text[forest.offsets[:-1]], has_text[forest.offsets[:-1]] = (
                True,
                False,
            )
            indices = np.flatnonzero(has_text & has_main_text[forest.parent])
            yield forest, indices, has_main_text[indices].astype(float)
