"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

The sampling rates meet each source's token target while minimising relative entropy against sampling every document
once. They are exponentially tilted: ``min(max_copies, exp(tilt * size ** power))``, where a source's tilt is the
Lagrange multiplier of its constraint. Newton's method solves the convex dual for the tilts, with Spark aggregating
gradients and curvatures over a histogram of document sizes. The rates are then rounded to integer copy counts.

All per-source state stays in DataFrames, so the number of sources is unbounded. Document text is shuffled only if
that state is too large to broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.expressions import unique_column_name
from touchline.operators.joins import join_null_safe
from touchline.operators.ordering import with_row_number, with_running_totals
from touchline.runtime import DEFAULT_SEED, broadcast_if_small, materialize

# The rounding step compensates for the solver's residual error.
_TOLERANCE = 1e-4
_MAX_STEPS = 100
_EXCLUSION_TILT = -1e3
# Decimal sums are independent of row order, so reruns are bit-for-bit reproducible.
_DECIMAL_TYPE = "decimal(38, 8)"


@dataclass(frozen=True)
class EntropyBalancing:
    """Settings for sampling ``volume`` times the corpus's tokens, with at most ``max_copies`` of each document.

    A ``size_power`` of 1 weights documents equally in the entropy, so long documents absorb most of the adjustment.
    A value of 0 weights tokens equally, giving one sampling rate per source.
    """

    volume: float = 1.5
    max_copies: int = 2
    size_power: float = 0.25
    seed: int = DEFAULT_SEED

    def leverage(self, size: Column) -> Column:
        """Return the factor that scales the tilt for a document of this size (at least 1)."""
        return F.pow(greatest(size, lit(1)), self.size_power)

    def rate(self, tilt: Column, size: Column) -> Column:
        """Return a document's expected number of copies."""
        return least(exp(tilt * self.leverage(size)), lit(float(self.max_copies)))

    def turn(self, key: Column, size: Column, rate: Column) -> Column:
        """Return the Pareto sampling rank (Rosén, 1997), or null for integer rates. Lower ranks round up first."""
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), key, size), 12) + 0.5
        ) / 2.0**52
        fraction = rate - floor(rate)
        return try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    ranked = with_row_number(sources, [asc_nulls_last("source")], "place", start=0)
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", get(weights, (col("place") % len(cycle)).cast("int")).alias("weight")
    )


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    method: EntropyBalancing = EntropyBalancing(),
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add or replace the ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    ``weights`` has ``source`` and ``weight`` columns. Sources missing from it get no copies, and null is treated as
    a regular source. Targets are capped by ``max_copies``, with the excess redistributed to other sources by weight.
    Each source's total deviates from its target by at most half the size of its longest document. Null sizes count
    as 0, and size 0 is sampled like size 1. Rows with the same key and size are rounded together.
    """
    size = coalesce(size.cast("long"), lit(0))
    sizes = materialize(
        docs.select(
            col(key_col).alias("id"),
            col(source_col).alias("source"),
            size.alias("size"),
        )
    )
    histogram = materialize(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    tilts = _solve_tilts(
        histogram, _compute_targets(histogram, weights, method), method
    )

    plan_col = unique_column_name(docs, "_plan")
    plans = broadcast_if_small(
        _build_rounding_rules(sizes, tilts, method).select(struct("*").alias(plan_col))
    )
    plan = col(plan_col)
    doc_size = col("size")
    rate = col("rate")
    rank = method.turn(col(key_col), doc_size, rate)
    rounds_up = (rank <= plan["first_cut"]) | (
        (rank <= plan["second_cut"]) & (doc_size < 2 * plan["gap"])
    )
    return (
        docs.join(plans, col(source_col).eqNullSafe(plan["source"]), "left")
        .withColumn("size", size)
        .withColumns({"source_size": plan["source_size"], "target": plan["target"]})
        .withColumn("rate", method.rate(plan["tilt"], doc_size))
        .withColumn("copies", floor(rate) + when(rounds_up, 1).otherwise(0))
        .drop(plan_col)
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    method: EntropyBalancing = EntropyBalancing(),
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by the copy count from ``with_copies``."""
    packed = docs.select(struct("*"), key_col, source_col, size).toDF(
        "row", "id", "source", "size"
    )
    copy_counts = with_copies(packed, weights, col("size"), method, "id")
    return copy_counts.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, method: EntropyBalancing
) -> DataFrame:
    """Compute targets by water-filling: raise tokens per unit weight until uncapped sources absorb the remainder."""
    sizes = histogram.select("source", "tokens", lit(0.0).alias("weight"))
    sources = materialize(
        sizes.unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(F.sum("tokens").alias("source_size"), F.max("weight").alias("weight"))
        .filter(col("source_size").isNotNull())
    )
    capacity = col("source_size") * method.max_copies
    scale = 0.0
    prev_capped_count = -1
    while True:
        is_capped = capacity <= col("weight") * scale
        total_tokens, capped_tokens, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
            count_if(is_capped),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(capacity, col("weight") * scale).alias("target"),
            )
        scale = (method.volume * total_tokens - capped_tokens) / float(uncapped_weight)
        prev_capped_count = capped_count


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, method: EntropyBalancing
) -> DataFrame:
    """Solve for all tilts at once with Newton's method. The Hessian is diagonal because each document has one source.

    Each solution is bracketed, and a step that would leave the bracket falls back to bisection.
    """
    target = col("target")
    tilt = col("tilt")
    size = col("size")
    gradient = col("gradient")
    # Leverage is at least 1, so the tilt lies between 0 and the log of the source's uniform sampling rate.
    bound = coalesce(log(try_divide(target, col("source_size"))), lit(_EXCLUSION_TILT))
    is_capped = target >= col("source_size") * method.max_copies
    initial_tilt = (
        when(target <= 0, _EXCLUSION_TILT)
        .when(is_capped, math.log(method.max_copies) + 1)
        .otherwise(0.0)
    )
    bracket = {"low": least(bound, lit(0.0)), "high": greatest(bound, lit(0.0))}
    state = broadcast_if_small(targets.withColumns({"tilt": initial_tilt, **bracket}))

    rate = method.rate(tilt, size)
    expected_tokens = col("tokens") * rate
    derivative = when(rate < method.max_copies, expected_tokens * method.leverage(size))
    converged = F.abs(gradient) <= greatest(_TOLERANCE * target, lit(0.01))
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, col("curvature"))
    next_tilt = (
        when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_STEPS):
        state = broadcast_if_small(
            join_null_safe(histogram, state, ["source"])
            .groupBy("source", "source_size", "target", "tilt", "low", "high")
            .agg(
                (
                    F.sum(expected_tokens.cast(_DECIMAL_TYPE)).cast("double") - target
                ).alias("gradient"),
                F.sum(derivative.cast(_DECIMAL_TYPE)).cast("double").alias("curvature"),
                F.sum(col("tokens") * floor(rate)).alias("certain"),
            )
            .withColumns(
                {"solved": converged, "tilt": next_tilt, "low": low, "high": high}
            )
        )
        if not state.filter(~col("solved")).count():
            return state.select(
                "source",
                "source_size",
                "target",
                "tilt",
                (target - col("certain")).alias("gap"),
            )
    raise ArithmeticError(f"The tilts did not converge in {_MAX_STEPS} Newton steps.")


def _build_rounding_rules(
    sizes: DataFrame, tilts: DataFrame, method: EntropyBalancing
) -> DataFrame:
    """Compute per-source rank cutoffs for rounding up, to cover the token shortfall from flooring every rate.

    Documents ranked up to ``first_cut`` fit within the shortfall. The next document may be long, so a second pass
    fills the remaining ``gap`` with later documents small enough to reduce it, up to ``second_cut``.
    """
    size = col("size")
    rank = col("turn")
    gap = col("gap")
    running_total = col("filled")
    candidates = materialize(
        join_null_safe(sizes, tilts, ["source"])
        .select(
            "source",
            "size",
            method.turn(col("id"), size, method.rate(col("tilt"), size)).alias("turn"),
        )
        .filter(rank.isNotNull())
    )

    def add_cutoff(
        rules: DataFrame, is_eligible: Column, within_budget: Column, cutoff_col: str
    ) -> DataFrame:
        eligible = join_null_safe(candidates, rules, ["source"]).filter(is_eligible)
        sizes_by_rank = eligible.groupBy("source", "turn", "gap").agg(
            F.sum("size").alias("size")
        )
        selected = with_running_totals(
            sizes_by_rank, ["source"], ["turn"], {"filled": "size"}
        ).filter(within_budget)
        cutoffs = selected.groupBy("source").agg(
            F.max("turn").alias(cutoff_col), F.max("filled").alias("filled")
        )
        return join_null_safe(rules, cutoffs, ["source"], "left")

    first_pass = add_cutoff(tilts, lit(True), running_total <= gap, "first_cut")
    first_pass = broadcast_if_small(
        first_pass.withColumn("gap", gap - zeroifnull(running_total)).drop("filled")
    )
    second_pass_filter = (col("first_cut").isNull() | (rank > col("first_cut"))) & (
        size < 2 * gap
    )
    return add_cutoff(
        first_pass, second_pass_filter, running_total - size / 2 <= gap, "second_cut"
    ).drop("filled")
