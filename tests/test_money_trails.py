"""Tests for money trail tracing, checked against a brute-force breadth-first search."""

from collections import defaultdict
from datetime import timedelta

from tallylake.fraud.trails import trace_money_trails
from tallylake.lake import read_warehouse
from tallylake.plans.star import StarSchema
from tallylake.schemas import (
    ACCOUNTS_SCHEMA,
    WAREHOUSE_FACTS_SCHEMA,
    WAREHOUSE_TYPES_SCHEMA,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.support import make_fact_row, create_df

MICROSECOND_IN_HOURS = 1 / 3.6e9


def brute_force_trails(star):
    type_names = {
        type_id: name.strip(" ").upper().replace("-", "_")
        for type_id, name in collect_rows(star.types)
    }
    timestamped_facts = [
        row for row in star.facts.collect() if row.transaction_date_time
    ]
    txns = [
        row
        for row in timestamped_facts
        if type_names.get(row.type_id) in ("TRANSFER", "CASH_OUT")
    ]
    outgoing_by_account = defaultdict(list)
    for txn in txns:
        outgoing_by_account[txn.orig_account_id].append(txn)

    visited, hops = {}, 0
    frontier = {
        txn: txn.transaction_id
        for txn in txns
        if type_names[txn.type_id] == "TRANSFER" and txn.is_fraud
    }
    while frontier:
        visited |= {txn: (hops, source_id) for txn, source_id in frontier.items()}
        next_frontier = {}
        for txn, source_id in frontier.items():
            for next_txn in (
                outgoing_by_account[txn.dest_account_id]
                if type_names[txn.type_id] == "TRANSFER"
                else []
            ):
                delay = next_txn.transaction_date_time - txn.transaction_date_time
                if next_txn not in visited and timedelta(0) <= delay <= timedelta(
                    hours=24
                ):
                    next_frontier[next_txn] = min(
                        source_id, next_frontier.get(next_txn, source_id)
                    )
        frontier, hops = next_frontier, hops + 1
    return [
        (
            txn.transaction_id,
            *hops_and_source,
            type_names[txn.type_id],
            txn.orig_account_id,
            txn.dest_account_id,
            txn.amount,
            txn.is_fraud,
        )
        for txn, hops_and_source in visited.items()
    ]


def make_star(spark, facts):
    types_df = create_df(
        spark,
        [(1, "TRANSFER"), (2, "cash-out"), (3, "PAYMENT")],
        WAREHOUSE_TYPES_SCHEMA,
    )
    return StarSchema(
        types_df,
        create_df(spark, [], ACCOUNTS_SCHEMA),
        create_df(spark, facts, WAREHOUSE_FACTS_SCHEMA),
    )


def test_trails_match_brute_force(spark, data_dir):
    star = read_warehouse(spark, data_dir)
    assert_rows_equal(collect_rows(trace_money_trails(star)), brute_force_trails(star))


def test_trail_follows_hops_within_24_hours_and_ends_at_cash_out(spark):
    trail_facts = {
        (10, 0, 10): make_fact_row(10, 1, 2, hours=24, is_fraud=True),
        (11, 0, 11): make_fact_row(11, 9, 2, hours=24, is_fraud=True),
        (1, 1, 10): make_fact_row(1, 2, 3, hours=24),
        (2, 1, 10): make_fact_row(2, 2, 2, hours=24),
        (3, 2, 10): make_fact_row(3, 3, 4, hours=48),
        (4, 3, 10): make_fact_row(4, 4, 5, hours=72 - MICROSECOND_IN_HOURS, type_id=2),
    }
    excluded_facts = [
        make_fact_row(20, 2, 6, hours=24 - MICROSECOND_IN_HOURS),
        make_fact_row(21, 3, 6, hours=48 + MICROSECOND_IN_HOURS),
        make_fact_row(22, 5, 6, hours=72),
        make_fact_row(23, 2, 6, hours=25, type_id=3),
        make_fact_row(24, 2, 6, hours=None),
        make_fact_row(25, 7, 8, type_id=2, is_fraud=True),
    ]
    trails_df = trace_money_trails(
        make_star(spark, [*trail_facts.values(), *excluded_facts])
    )
    assert_rows_equal(
        collect_rows(trails_df.select("transaction_id", "hops", "source_id")),
        list(trail_facts),
    )


def test_returns_no_trails_without_fraud(spark):
    assert trace_money_trails(make_star(spark, [make_fact_row(1, 1, 2)])).count() == 0
