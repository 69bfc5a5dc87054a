"""Language identification by cross-parsing entropy.

A suffix automaton is built from a sample of labelled text for each language. Input text is split into the longest
phrases that occur in the sample, and each phrase costs the logarithm of the sample's length to encode. The language
that encodes the whole text in the fewest bits is predicted. The score also compares that cost to an uncompressed
baseline, so text that no sample helps to compress, such as text in an unknown script, scores near 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    least,
    lit,
    pmod,
    substr,
    xxhash64,
)

from tallylake.llm.arrays import text_udf
from tallylake.llm.cross_parsing import SuffixAutomaton, build_automaton, count_phrases
from tallylake.llm.words import normalize_texts
from tallylake.operators.lookup import lookup_join
from tallylake.sources.scratch import materialize
from tallylake.sources.shipping import ship_package

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
EXCERPT_CHARS = 128
# The model is collected to the driver and broadcast to every executor, so its size is checked first.
MAX_MODEL_BYTES = 512 << 20

_AUTOMATON_SCHEMA = "lang string, size long, edges binary, after_first binary"
_LETTER_PATTERN = r"\p{L}"
# A phrase is encoded as either a position in the sample or one of this many literal bytes.
_ALPHABET_SIZE = 256
_RAW_BITS_PER_BYTE = 8
# Softmax temperature, since phrase counts are noisy. Saving this many bits makes a language twice as likely as another.
_BITS_PER_DOUBLING = 4.0
# A score of 0 is reserved for texts that were not classified.
_MIN_SCORE = 1e-12
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    automata: list[SuffixAutomaton]
    bits_per_phrase: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.full(len(texts), np.nan)
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            normalized = [
                b" " + text
                for text in normalize_texts(texts.filter(has_letters).to_pylist())
            ]
            bits = count_phrases(normalized, self.automata) * self.bits_per_phrase
            min_bits = bits.min(axis=1)
            lengths = np.array([len(text) for text in normalized])
            logits = (
                min_bits[:, None]
                - np.column_stack([bits, lengths * _RAW_BITS_PER_BYTE])
            ) / _BITS_PER_DOUBLING
            labels[has_letters] = np.array(self.languages, object)[bits.argmin(axis=1)]
            scores[has_letters] = np.exp2(-np.logaddexp2.reduce(logits, axis=1)).clip(
                _MIN_SCORE, 1
            )
            entropies[has_letters] = min_bits / lengths
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(entropies, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def train_language_model(
    labelled_df: DataFrame, excerpts_per_language: int = 512
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns. Rows with a null language or no letters are ignored.

    One excerpt is sampled from each of up to ``excerpts_per_language`` distinct texts per language. Languages with
    fewer texts use longer excerpts. Both texts and excerpts are selected by hash, so the model is independent of
    partitioning and duplicate rows. If there are no valid rows, the model contains no languages.
    """
    ship_package(labelled_df.sparkSession)
    by_language = _sample_excerpts(labelled_df, excerpts_per_language).groupBy("lang")
    automata_df = materialize(
        by_language.applyInArrow(_build_automaton_table, _AUTOMATON_SCHEMA), "automata"
    )
    model_bytes = automata_df.agg(F.sum(F.length("edges"))).first()[0] or 0
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"the automata take {model_bytes} bytes; use fewer excerpts per language"
        )
    rows = sorted(automata_df.collect())
    automata = [
        SuffixAutomaton(
            np.frombuffer(row.edges, np.int64), np.frombuffer(row.after_first, np.int64)
        )
        for row in rows
    ]
    return LanguageModel(
        [row.lang for row in rows],
        automata,
        np.log2([row.size + _ALPHABET_SIZE for row in rows]),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the cross entropy ``bits_per_byte``, using the full ``text``.

    Existing columns with these names are replaced; all rows and other columns are preserved. If the text is null or
    has no letters, or the model has no languages, the result is ``und`` with a score of 0 and null entropy. Ties
    are broken by language name in code point order. No shuffle is required.
    """
    prediction = _build_prediction_column(docs.sparkSession, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, unchanged. ``und`` rows are always dropped."""
    score = _build_prediction_column(docs.sparkSession, model)["score"]
    return docs.where(score >= min_score if min_score > 0 else score > 0)


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )("text")


def _sample_excerpts(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    valid_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    hashed_df = valid_df.select("lang", "text", xxhash64("text").alias("hash"))
    counts_df = materialize(
        hashed_df.groupBy("lang").agg(approx_count_distinct("hash").alias("texts")),
        "languages",
    )

    # Downsample by hash first so that only about 2 * sample_size texts are sorted per language, regardless of its size.
    sampled_df = lookup_join(hashed_df, {"lang": counts_df}, "inner").where(
        pmod("hash", "texts") < 2 * sample_size
    )
    length = (EXCERPT_CHARS * sample_size / least("texts", lit(sample_size))).cast(
        "int"
    )
    start = pmod(F.hash("hash"), greatest(F.length("text") - length + 1, lit(1))) + 1
    excerpts_df = sampled_df.select(
        "lang", "hash", substr("text", start, length).alias("excerpt")
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("hash", "excerpt")
    )
    return excerpts_df.withColumn("place", row_number).where(
        col("place") <= sample_size
    )


def _build_automaton_table(excerpts: pa.Table) -> pa.Table:
    sample = b" " + b"".join(
        normalize_texts(excerpts.sort_by("place")["excerpt"].to_pylist())
    )
    arrays = {
        name: array.tobytes()
        for name, array in build_automaton(sample)._asdict().items()
    }
    return pa.Table.from_pylist(
        [{"lang": excerpts["lang"][0].as_py(), "size": len(sample), **arrays}]
    )
