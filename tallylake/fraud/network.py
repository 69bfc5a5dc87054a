"""Graph analysis of transfers between accounts: fraud ring detection and risk propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from tallylake.functions.columns import named, explode_rows
from tallylake.functions.money import cents, total
from tallylake.functions.patterns import TRANSFER
from tallylake.functions.text import canonical_type
from tallylake.operators.components import connected_components
from tallylake.operators.lookup import lookup_join, salted_join
from tallylake.operators.skew import estimate_salt_counts
from tallylake.sources.scratch import materialize

CHECKPOINT_INTERVAL = 5


def rings(silver_df: DataFrame) -> DataFrame:
    """Assign each account involved in a fraudulent transfer to its fraud ring (connected component).

    A ring is identified by its smallest account code. Each row includes the ring's size, transfer count and amount.
    """
    edges_df = silver_df.filter(col("is_fraud") & (canonical_type() == TRANSFER))
    by_sender = edges_df.groupBy(col("name_orig").alias("node"))
    sender_totals_df = by_sender.agg(
        *named(links=count("*"), amount=total(cents("amount")))
    )
    components_df = connected_components(edges_df, "name_orig", "name_dest")
    ring_aggs = named(
        ring=F.min("node"),
        ring_size=count("*"),
        ring_transfers=F.sum("links"),
        ring_amount=total("amount"),
    )
    ring_stats_df = materialize(
        components_df.join(sender_totals_df, "node", "left")
        .groupBy("component")
        .agg(*ring_aggs),
        "rings",
    )
    return (
        lookup_join(components_df, {"component": ring_stats_df})
        .drop("component")
        .withColumnRenamed("node", "account_code")
    )


def propagate_risk(
    silver_df: DataFrame, num_iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank on the transfer graph, seeded with the receivers of known fraud.

    In each iteration, an account distributes its risk evenly across its distinct receivers, or retains it if
    it has none. Only accounts already reached from a seed take part in an iteration.
    """
    transfers_df = silver_df.filter(
        (canonical_type() == TRANSFER) & (col("name_orig") != col("name_dest"))
    )
    edges = transfers_df.groupBy(*named(account_code="name_orig", target="name_dest"))
    edges = materialize(
        edges.agg(bool_or(col("is_fraud").eqNullSafe(True)).alias("fraud")), "edges"
    )
    vertices_df = materialize(_build_vertices(edges), "accounts")
    transitions_df = materialize(_build_transition_edges(edges, vertices_df), "routes")
    (salt_counts,) = estimate_salt_counts(transitions_df, ["account_code"])

    seeds_df = vertices_df.filter("is_seed")
    seed_weight = 1 / max(seeds_df.count(), 1)
    risk_df = seeds_df.select("account_code", lit(seed_weight).alias("risk"))
    restart_df = seeds_df.select(
        "account_code", lit((1 - damping) * seed_weight).alias("risk")
    )
    for iteration in range(1, num_iterations + 1):
        contributions_df = salted_join(
            transitions_df, risk_df, ["account_code"], salt_counts, "inner"
        )
        contributions_df = contributions_df.select(
            *named(account_code="target", risk=damping * col("risk") / col("targets"))
        )
        risk_df = (
            contributions_df.unionByName(restart_df)
            .groupBy("account_code")
            .agg(F.sum("risk").alias("risk"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            risk_df = materialize(risk_df, "risk")
    return (
        vertices_df.drop("targets")
        .join(risk_df, "account_code", "left")
        .fillna(0.0, subset=["risk"])
    )


def _build_vertices(edges_df: DataFrame) -> DataFrame:
    endpoints = explode_rows(
        {"account_code": "account_code", "is_seed": lit(False), "targets": lit(1)},
        {"account_code": "target", "is_seed": "fraud", "targets": lit(0)},
    )
    by_account = edges_df.select(endpoints).groupBy("account_code")
    return by_account.agg(*named(is_seed=bool_or("is_seed"), targets=F.sum("targets")))


def _build_transition_edges(edges_df: DataFrame, vertices_df: DataFrame) -> DataFrame:
    """Attach the sender's out-degree (``targets``) to each edge and add a self-loop for each dangling vertex."""
    has_out_edges = col("targets") > 0
    self_loops_df = vertices_df.filter(~has_out_edges).select(
        "account_code", *named(target="account_code", targets=lit(1))
    )
    out_degrees_df = vertices_df.filter(has_out_edges).drop("is_seed")
    return lookup_join(
        edges_df.drop("fraud"), {"account_code": out_degrees_df}, "inner"
    ).unionByName(self_loops_df)
