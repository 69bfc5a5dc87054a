"""Schemas and reader for the corpus tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.storage import join_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        join_path(data_dir, f"{table_name}.parquet")
    )
