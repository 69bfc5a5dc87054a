"""Checks and audits of raw records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallylake.functions.clock import hours, step_to_timestamp, is_within_day_after
from tallylake.functions.columns import any_of, named, explode_rows
from tallylake.functions.measures import sum_counts, count_where, safe_divide
from tallylake.functions.money import cents
from tallylake.functions.parsing import parse_field
from tallylake.functions.records import (
    arrival_sort_key,
    has_malformed_fields,
    is_complete,
    is_well_formed,
    record_digest,
    record_time,
)
from tallylake.functions.text import (
    canonical_type,
    is_non_empty,
    is_known_type,
    is_merchant,
)
from tallylake.plans.cleaning import flag_duplicate_candidates
from tallylake.schemas import (
    FIELD_MAX_LENGTHS,
    FLAG_FIELDS,
    MAX_STEP,
    MONEY_FIELDS,
    TYPED_FIELDS,
)

LATENESS_THRESHOLDS_HOURS = (1, 3, 6, 12, 24, 48, 96, 168, 336)


def check_domains(raw_df: DataFrame, max_step: int = MAX_STEP) -> DataFrame:
    """Count the rows that violate each documented value domain. Missing values are not violations."""
    step = parse_field("step")
    rules = {
        "type_domain": is_non_empty("type") & ~is_known_type(canonical_type()),
        "step_range": has_malformed_fields(["step"])
        | ~step.between(1, max_step)
        | (step % 1 != 0),
        "money_format": has_malformed_fields(MONEY_FIELDS),
        "flag_domain": any_of(~col(field).isin("", "0", "1") for field in FLAG_FIELDS),
        "merchant_balance": is_merchant("nameDest")
        & any_of(
            parse_field(field) != 0 for field in ("oldbalanceDest", "newbalanceDest")
        ),
        "text_width": any_of(
            length(field) > max_length
            for field, max_length in FIELD_MAX_LENGTHS.items()
        ),
    }
    counts = raw_df.agg(
        *named(
            rows_checked=count("*"),
            **{name: count_where(rule) for name, rule in rules.items()},
        )
    )
    checks = explode_rows(
        *({"check_name": lit(name), "violations": name} for name in rules)
    )
    return counts.select(checks, "rows_checked").withColumn(
        "passed", col("violations") == 0
    )


def compute_scorecard(raw_df: DataFrame) -> DataFrame:
    """Compute the pass rate for each of the six data quality dimensions."""
    parsed_df = raw_df.withColumns(
        {f"{field}_value": parse_field(field) for field in TYPED_FIELDS}
    )
    rules = {
        "completeness": is_complete(),
        "validity": ~any_of(
            is_non_empty(field) & isnull(f"{field}_value") for field in TYPED_FIELDS
        ),
        "consistency": is_known_type("type"),
        "accuracy": F.abs(cents("oldbalanceOrg_value") - cents("newbalanceOrig_value"))
        == cents("amount_value"),
        "timeliness": is_within_day_after(
            "arrived_at", step_to_timestamp("step_value")
        ),
    }
    # Group by record digest to measure uniqueness in the same scan. Only digests and counts are shuffled.
    metrics = {
        "checked": count("*"),
        **{name: count_where(rule) for name, rule in rules.items()},
    }
    per_record = parsed_df.groupBy(record_digest()).agg(*named(**metrics))
    counts = per_record.agg(
        *named(uniqueness=count("*"), **{name: sum_counts(name) for name in metrics})
    )
    dimensions = (
        {"dimension": lit(name), "checked": "checked", "passed": name}
        for name in [*rules, "uniqueness"]
    )
    scores = counts.select(explode_rows(*dimensions))
    return scores.withColumn("score", safe_divide("passed", "checked"))


def compute_lateness(
    raw_df: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_HOURS
) -> DataFrame:
    """For each threshold in hours, count the rows that arrive on time, late, or ``ahead`` of their event time.

    Rows without an event time are ignored. This shows how many records a stream would have to divert
    with that allowed lateness.
    """
    delay = col("delay")
    delays = raw_df.select((col("arrived_at") - record_time()).alias("delay"))
    late_counts = [
        struct(
            *named(
                limit_hours=lit(threshold), late=count_where(delay > hours(threshold))
            )
        )
        for threshold in thresholds
    ]
    counts = delays.agg(
        *named(
            timed=count(delay),
            ahead=count_where(delay < hours(0)),
            limits=array(*late_counts),
        )
    )
    on_time = col("timed") - col("ahead") - col("late")
    metrics = named(
        on_time=on_time,
        late="late",
        ahead="ahead",
        on_time_share=safe_divide(on_time, "timed"),
    )
    return counts.select("*", inline("limits")).select("limit_hours", *metrics)


def find_duplicate_records(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicated record, with its first occurrence and its number of ``copies`` and ``files``."""
    candidates = flag_duplicate_candidates(raw_df).filter("may_repeat")
    per_file = candidates.groupBy(record_digest().alias("digest"), "source_file").agg(
        *named(
            first=F.min(arrival_sort_key()), last=F.max("arrived_at"), copies=count("*")
        )
    )
    per_record = per_file.groupBy("digest").agg(
        *named(
            first=F.min("first"),
            last=F.max("last"),
            copies=F.sum("copies"),
            files=count("*"),
        )
    )
    return per_record.filter(col("copies") > 1).select(
        "first.source_file",
        "first.line_no",
        "copies",
        "files",
        *named(first_arrived_at="first.arrived_at", last_arrived_at="last"),
    )


def audit_files(raw_df: DataFrame) -> DataFrame:
    """Count the incomplete, duplicate, malformed, loaded and late-loaded rows of each file.

    A record's first occurrence is attributed to its source file, so a file's remaining complete rows must be
    duplicates. This avoids joining the rows back to their duplicate groups.
    """
    file_totals = raw_df.groupBy("source_file").agg(
        *named(arrived_at=F.min("arrived_at"), row_count=count("*"))
    )

    # A file's incomplete rows form one group with a null digest. Complete but malformed rows have a null timestamp.
    complete = is_complete()
    event_time = col("txn_ts")
    group_keys = named(
        digest=when(complete, record_digest()),
        incomplete_in=when(~complete, col("source_file")),
        txn_ts=when(complete & is_well_formed(), record_time()),
    )
    groups = raw_df.groupBy(*group_keys).agg(
        *named(first=F.min(arrival_sort_key()), rows=count("*"))
    )
    metrics = named(
        incomplete=sum_counts("rows", isnull("digest")),
        malformed=count("digest") - count(event_time),
        loaded=count(event_time),
        loaded_late=count_where(col("first.arrived_at") > event_time + hours(24)),
        oldest_ts=F.min(event_time),
    )
    audit_df = file_totals.join(
        groups.groupBy("first.source_file").agg(*metrics), "source_file", "left"
    ).fillna(0)
    duplicate_count = (
        col("row_count") - col("incomplete") - col("malformed") - col("loaded")
    )
    outcome_cols = [
        "incomplete",
        duplicate_count.alias("duplicates"),
        "malformed",
        "loaded",
        "loaded_late",
        "oldest_ts",
    ]
    return audit_df.select(*file_totals.columns, *outcome_cols)
