"""Pipeline that turns raw documents into a token stream for training.

Each stage consumes the output of the previous one. All stages except the last return rows of ``documents``
unchanged, including any extra columns, and all operate on whole texts.

Null and empty texts have no language and are dropped by the first stage, as are all texts if no row has a language
label to train on. A null language, source or id does not drop a row. The second stage removes duplicate rows, and
only the mixing stage reintroduces them. Empty input produces an empty stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.llm import decontamination, language, mixing, near_duplicates
from tallylake.llm.queries import SOURCE_WEIGHTS, build_token_index
from tallylake.llm.tables import read_corpus_table
from tallylake.sources.scratch import materialize, new_scratch_dir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' own labels and drop texts it cannot confidently classify."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting each zero to three times."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's position in the stream, with the store path as ``store``."""
    store_dir = new_scratch_dir(spark, "tokens")
    return build_token_index(docs, store_dir).withColumn("store", lit(store_dir))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token_output", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
