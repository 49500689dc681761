"""Mixes sources by weights that change over the course of training, using only built-in Spark functions.

Training runs from position 0 to 1. A source's cumulative demand is the integral of its weight up to a
position. Inverting that curve maps a document's word offset within its source to a training position,
and sorting by position produces a stream whose local mix follows the schedule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.rows import deduplicate_by_id
from lakeferry.operators.ordering import with_window_columns
from lakeferry.scaling import join_null_safe, broadcast_if_small, materialize

# Weights at evenly spaced positions from the start of training to the end, linearly interpolated in between.
Schedule = Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Sampling and ordering settings for the training mix."""

    # A table of ``source`` and ``schedule``, or schedules assigned round-robin to sources in code point order, nulls last.
    schedules: DataFrame | Sequence[Schedule]
    # Number of words to sample, as a multiple of the total word count.
    budget: float = 1.0
    # Maximum number of words to sample from a source, as a multiple of its word count.
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and sampled ``positions``.

    Sizes are word counts. The budget is allocated to sources in proportion to their schedule integrals.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    Whole documents are sampled in a seeded random order, epoch after epoch, while a copy's midpoint is within
    the target. Each source therefore misses its target by at most half a document, and runs are deterministic.

    Null is treated as a regular source. Sources without a schedule aren't sampled, and negative weights count
    as 0. Null and blank texts have size 0 and are skipped; long texts are never truncated. Null and duplicate
    ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns an empty result.
    """
    return _plan(
        deduplicate_by_id(documents.select("doc_id", "source", "text")), config
    )


def mix_documents(
    documents: DataFrame, config: MixConfig, position: str | None = "position"
) -> DataFrame:
    """Return the document copies sampled by `plan_mix`, with all columns, range-sorted into training order.

    ``position`` names the output column for the training position and replaces any existing column of that
    name. Pass None to omit it. Ties in position are broken by id.
    """
    documents = deduplicate_by_id(documents)
    positions_df = (
        _plan(documents, config)
        .where("taken > 0")
        .select("doc_id", F.explode("positions").alias("position"))
    )
    sampled_df = documents.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(positions_df), "doc_id"
    )
    sorted_df = sampled_df.orderBy("position", "doc_id")
    if position:
        sorted_df = sorted_df.withColumn(
            "row", F.col("row").withField(position, F.col("position"))
        )
    return sorted_df.select("row.*")


def _plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN))
    ).cast("bigint")
    random_key = F.xxhash64("doc_id", F.lit(config.seed))
    sizes_df = documents.select(
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
        random_key.alias("draw"),
    )
    sizes_df, metrics = materialize(sizes_df, words=F.sum("size"))
    sources = _with_schedules(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        config.schedules,
    )
    targets = _with_targets(
        sources, config.budget * (metrics["words"] or 0), config.max_epochs
    )

    cumulative_df = with_window_columns(
        sizes_df, ["source"], ["draw", "doc_id"], totals={"through": F.col("size")}
    )
    cumulative_df = join_null_safe(
        cumulative_df, broadcast_if_small(targets), ["source"]
    )
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(config.max_epochs)))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size")
        + F.col("through")
        - F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _invert_cumulative_demand(midpoint / F.col("target")),
    )
    return cumulative_df.withColumn("positions", positions).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.size("positions") * F.col("size")).alias("taken"),
        "positions",
    )


def _with_schedules(
    sources: DataFrame, schedules: DataFrame | Sequence[Schedule]
) -> DataFrame:
    """Add each source's ``schedule`` and ``demand``, the cumulative integral at each schedule point."""
    if isinstance(schedules, DataFrame):
        source_schedules = schedules.groupBy("source").agg(
            F.max("schedule").alias("schedule")
        )
        sources = join_null_safe(sources, source_schedules, ["source"], "left")
    else:
        flagged_df = sources.withColumn("unnamed", F.col("source").isNull())
        ranked_df = with_window_columns(
            flagged_df, [], ["unnamed", "source"], totals={"rank": F.lit(1)}
        )
        schedule_array = F.array(
            *[F.lit(list(map(float, schedule))) for schedule in schedules]
        )
        schedule_index = ((F.col("rank") - 1) % len(schedules)).cast("int")
        sources = ranked_df.select(
            "source", "source_size", schedule_array[schedule_index].alias("schedule")
        )
    weights_sql = """transform(
        sequence(0, greatest(size(schedule), 2) - 1),
        i -> greatest(0D, get(schedule, least(i, size(schedule) - 1))))"""
    demand_sql = """aggregate(
        sequence(1, size(schedule) - 1), array(0D),
        (sums, i) -> array_append(sums, sums[i - 1] + (schedule[i - 1] + schedule[i]) / 2 / (size(schedule) - 1)))"""
    return sources.withColumn("schedule", F.expr(weights_sql)).withColumn(
        "demand", F.expr(demand_sql)
    )


def _with_targets(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` using water-filling allocation.

    Sources saturate in order of their cap-to-weight ratio. Capping a prefix of that order and distributing the
    remaining budget gives a candidate level in words per unit weight. The highest level exhausts the budget.
    """
    weighted_df = sources.withColumns(
        {"weight": F.element_at("demand", -1), "cap": F.col("source_size") * max_epochs}
    )
    weighted_df = weighted_df.withColumn(
        "full_at", F.coalesce(F.try_divide("cap", "weight"), F.lit(math.inf))
    )
    cumulative_df = with_window_columns(
        weighted_df,
        [],
        ["full_at", "source"],
        totals={"caps": F.col("cap"), "weights": F.col("weight")},
        group_totals={"all_weights": F.col("weight")},
    )
    uncapped_weight = F.greatest(
        F.col("all_weights") - F.col("weights"), F.lit(0)
    ) + F.col("weight")
    candidate_levels = F.when(
        F.col("weight") > 0,
        (word_budget - F.col("caps") + F.col("cap")) / uncapped_weight,
    )
    level = cumulative_df.agg(F.max(candidate_levels)).first()[0] or 0.0
    return weighted_df.select(
        *sources.columns,
        F.least("cap", F.col("weight") * level).cast("double").alias("target"),
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position where a source's piecewise quadratic cumulative demand reaches ``fraction`` of its total."""
    demand = F.col("demand")
    schedule = F.col("schedule")
    num_segments = F.size(schedule) - 1
    target_demand = fraction * F.element_at(demand, -1)
    segment = F.size(
        F.filter(
            F.slice(demand, 2, num_segments - 1),
            lambda cumulative: cumulative < target_demand,
        )
    )
    residual = (target_demand - demand[segment]) * num_segments
    start_weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    weight_at_position = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * residual, F.lit(0.0))
    )
    return (segment + 2 * residual / (start_weight + weight_at_position)) / num_segments
