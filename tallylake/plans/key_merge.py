"""Merge duplicate surrogate keys left by earlier loads, which split a natural key's metrics in every report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallylake.functions.text import canonical_type
from tallylake.operators.lookup import lookup_join
from tallylake.plans.star import StarSchema
from tallylake.session import run_concurrently
from tallylake.sources.scratch import materialize


def deduplicate_dimension(
    dimension_df: DataFrame, surrogate_key: str, natural_key: str
) -> DataFrame:
    """Return one row per natural key, keeping its smallest ID."""
    return (
        dimension_df.groupBy(natural_key)
        .agg(F.min(surrogate_key).alias(surrogate_key))
        .select(surrogate_key, natural_key)
    )


def remap_facts_to_canonical_ids(star: StarSchema) -> DataFrame:
    """Remap foreign keys to the smallest ID of each natural key. IDs missing from the dimensions are left unchanged.

    The facts are joined only to the IDs that change, which are usually few enough to avoid shuffling the facts.
    """
    type_mapping_df, account_mapping_df = run_concurrently(
        star.facts.sparkSession,
        lambda: _build_id_mapping(star.types, "type_id", "transaction_type"),
        lambda: _build_id_mapping(star.accounts, "account_id", "account_code"),
    )
    id_mappings = {
        "type_id": type_mapping_df,
        "orig_account_id": account_mapping_df,
        "dest_account_id": account_mapping_df,
    }
    joined_df = lookup_join(
        star.facts,
        {
            key: mapping_df.toDF(key, f"smallest_{key}")
            for key, mapping_df in id_mappings.items()
        },
    )
    return joined_df.withColumns(
        {key: coalesce(f"smallest_{key}", key) for key in id_mappings}
    ).select(*star.facts.columns)


def merge_keys(star: StarSchema) -> StarSchema:
    """Return the star schema with one ID per account code and one per normalized transaction type."""
    normalized_star = star._replace(
        types=star.types.withColumn(
            "transaction_type", canonical_type("transaction_type")
        )
    )
    return StarSchema(
        deduplicate_dimension(normalized_star.types, "type_id", "transaction_type"),
        deduplicate_dimension(normalized_star.accounts, "account_id", "account_code"),
        remap_facts_to_canonical_ids(normalized_star),
    )


def _build_id_mapping(
    dimension_df: DataFrame, surrogate_key: str, natural_key: str
) -> DataFrame:
    key_stats_df = dimension_df.groupBy(natural_key).agg(
        F.min(surrogate_key).alias("smallest"), count("*").alias("ids")
    )
    duplicates_df = lookup_join(
        dimension_df,
        {natural_key: materialize(key_stats_df.filter(col("ids") > 1), "shared-texts")},
        "inner",
    )
    return materialize(
        duplicates_df.filter(col(surrogate_key) != col("smallest")).select(
            surrogate_key, "smallest"
        ),
        "aliases",
    )
