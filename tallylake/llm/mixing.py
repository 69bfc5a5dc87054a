"""Mix sources to target weights using balanced sampling.

A source upsampled to 1.3 times its size contributes each document once, plus a second copy with probability 0.3.
The cube method rounds those probabilities so that both the word count and the document count match their expected
values. The flight phase runs independently on blocks of bounded size. Undecided units are then regrouped and the
phase repeats, until each source fits in one block and the landing phase can finish it.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallylake.functions.columns import named
from tallylake.llm import cube
from tallylake.operators.lookup import lookup_join
from tallylake.operators.numbering import with_row_number
from tallylake.sources.scratch import materialize
from tallylake.sources.shipping import ship_package


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: list[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling through ``pattern`` over the sources in code point order, nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank", first=0
    )
    return ranked.select(
        "source",
        get(lit(pattern), (col("rank") % len(pattern)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_units: int = 512,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per document, with ``row`` (a struct of the ``carry`` columns), ``size`` in words,
    ``source_size``, ``target`` and ``copies``.

    The word budget is ``share`` of the total word count, allocated in proportion to each ``source``'s ``weight`` in
    ``weights``. Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed to the
    other sources by weight. Each source ends up within half a document of its target, and no row gets more than
    ``max_repeats`` copies. The result depends on the rows and the seed, not on row order or partitioning.

    Null sources and ids are treated as ordinary values, and null text has no words. A source with no positive weight
    or no words contributes nothing. Duplicate rows are all counted, and their copies are spread evenly among them.
    Empty input produces empty output.
    """
    if block_units < 8:
        raise ValueError("a block needs room for the open units of several others")
    ship_package(docs.sparkSession)
    # Duplicate rows form one sampling unit, and only the unit's last copy is sampled at random.
    unit_key = struct("source", "doc_id", xxhash64("text").alias("hash"))
    unit_counts = docs.groupBy(*named(unit=unit_key, size=word_count("text"))).agg(
        count("*").alias("rows")
    )
    units = materialize(unit_counts, "units").withColumn(
        "stratum", struct(col("unit.source"))
    )
    targets, max_units = _compute_source_targets(units, weights, share, max_repeats)

    expected_copies = col("rows") * col("rate")
    sampling_cols = {
        "whole": floor(expected_copies),
        "chance": expected_copies - floor(expected_copies),
    }
    sampled = _sample_units(
        lookup_join(units, {"stratum": targets}, "inner").withColumns(sampling_cols),
        max_units,
        seed,
        block_units,
    )

    keyed_rows = docs.select(*named(unit=unit_key, row=struct(*carry)))
    if units.filter("rows > 1").isEmpty():
        plan = keyed_rows.join(sampled, "unit").withColumn("turn", lit(0))
    else:
        # Number the rows of each unit consecutively, even when the unit is too large for a single task.
        plan = with_row_number(
            lookup_join(keyed_rows, {"unit": sampled}, "inner"), ["unit"], "turn"
        )
    copies = floor(
        (col("whole") + col("chance") + col("turn") % col("rows")) / col("rows")
    )
    return plan.select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as ``plan_mix`` specifies."""
    plan = plan_mix(docs, weights, **options)
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> tuple[DataFrame, int]:
    """Return each source's target and sampling rate, and the maximum number of units in any source."""
    totals = named(source_size=F.sum(col("size") * col("rows")), units=count("*"))
    source_weights = weights.groupBy(struct("source").alias("stratum")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        units.groupBy("stratum").agg(*totals).join(source_weights, "stratum", "left")
    )
    sources = materialize(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )

    # Water-filling: raise the level (words per unit of weight) until the uncapped sources absorb the remaining budget.
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        agg_exprs = (
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
            F.max("units"),
        )
        num_capped, next_level, max_units = sources.agg(*agg_exprs).first()
        if num_capped == prev_num_capped or next_level is None:
            break
        level = max(level, next_level)
        prev_num_capped = num_capped

    target = least(weight * level, cap)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return (
        sources.select(
            "stratum", "source_size", "units", *named(target=target, rate=rate)
        ),
        max_units or 0,
    )


def _sample_units(
    units: DataFrame, max_units: int, seed: int, block_units: int
) -> DataFrame:
    """Round each unit's inclusion probability (``chance``) to 0 or 1 with the cube method.

    The ``units`` column is an upper bound on the number of undecided units in the row's source.
    """
    is_final_round = max_units <= block_units
    run_phase = cube.land if is_final_round else cube.fly

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("lot")
        rng = np.random.default_rng(abs(block["lot"][0].as_py()))
        probabilities = run_phase(
            block["chance"].to_numpy(), block["size"].to_numpy(), rng
        )
        return block.set_column(
            block.column_names.index("chance"), block.field("chance"), [probabilities]
        )

    unit_hash = xxhash64("unit", lit(seed), lit(max_units))
    num_blocks = ceil(col("units") / block_units)
    blocked_units = units.withColumns(
        {
            "lot": unit_hash,
            "block": pmod(unit_hash, num_blocks),
            "units": 2 * num_blocks,
        }
    )
    sampled = blocked_units.groupBy("stratum", "block").applyInArrow(
        sample_block, blocked_units.schema
    )
    if is_final_round:
        return sampled
    flight_result = materialize(sampled, "flown")
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    max_undecided = 2 * -(-max_units // block_units)
    return flight_result.filter(~is_undecided).unionByName(
        _sample_units(
            flight_result.filter(is_undecided), max_undecided, seed, block_units
        )
    )
