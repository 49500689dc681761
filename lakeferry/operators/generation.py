"""Generates tables of any size from field specs.

Every random number is a hash of the seed, the field name and the row ID. As a result, the output is
independent of partitioning, a retried task writes the same rows, and adding a field doesn't affect the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div, int_div
from lakeferry.functions.providers import PROVIDERS
from lakeferry.functions.sql_text import identifier
from lakeferry.scaling import broadcast_if_small_with_metrics
from lakeferry.sources.csv_files import ROWS_PER_FILE

_BAND_BITS = 12


@dataclass(frozen=True)
class Field:
    """Spec for a generated column: a provider with arguments, a SQL expression, or by default the zero-based row ID.

    A provider is one of `PROVIDERS` or the name of a pool. An expression may reference earlier fields.
    Fields whose names start with an underscore are available to expressions but dropped from the output.
    """

    name: str
    provider: str | None = None
    arguments: Mapping = field(default_factory=dict)
    expression: str | None = None


def generate_table(
    spark: SparkSession,
    fields: Sequence[Field],
    rows: int,
    seed: int,
    pools: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Generate synthetic rows. Each pool is a DataFrame of ``value`` and integer ``weight`` for weighted sampling."""
    pools = pools or {}
    _validate_fields(fields, rows, pools)
    used_pools = {
        spec.provider: pools[spec.provider] for spec in fields if spec.provider in pools
    }
    sampler = _WeightedSampler(used_pools) if used_pools else None

    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_FILE)
    )
    df = spark.range(0, rows, 1, num_partitions).toDF("__row")
    for spec in fields:
        random_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(spec.name), "__row")
        if spec.provider in pools:
            df = sampler.draw(df, spec.provider, random_hash, spec.name)
        elif spec.provider:
            df = df.withColumn(
                spec.name, PROVIDERS[spec.provider](random_hash, **spec.arguments)
            )
        else:
            df = df.withColumn(spec.name, F.expr(spec.expression or "__row"))
    return df.select(
        *[identifier(spec.name) for spec in fields if not spec.name.startswith("_")]
    )


def _validate_fields(
    fields: Sequence[Field], rows: int, pools: Mapping[str, DataFrame]
) -> None:
    if rows < 0:
        raise ValueError("the number of rows can't be negative")
    if len({spec.name.lower() for spec in fields}) < len(fields):
        raise ValueError("two fields have the same name")
    for spec in fields:
        if spec.provider and spec.expression:
            raise ValueError(f"field {spec.name} has both a provider and an expression")
        if spec.provider and spec.provider not in {*PROVIDERS, *pools}:
            raise ValueError(
                f"field {spec.name} has the unknown provider {spec.provider}"
            )


class _WeightedSampler:
    """Weighted sampling from pools of any size, implemented as an equi-join.

    Each value covers a range of the cumulative weight equal in length to its own weight. The total
    weight (``tickets``) is split into roughly one bin (``cell``) per value, so a sampled offset is
    compared with only the few values in its bin. Ranges for all pools are computed in one pass.
    """

    def __init__(self, pools: Mapping[str, DataFrame]) -> None:
        self._numbers = {name: pool_id for pool_id, name in enumerate(pools)}
        tagged_dfs = [
            pool_df.selectExpr(
                f"{pool_id} AS pool",
                f"value AS value_{pool_id}",
                "bigint(weight) AS weight",
            )
            for pool_id, pool_df in enumerate(pools.values())
        ]
        values_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        ).where("weight > 0")
        ranges_df = self._assign_tickets(values_df).withColumn(
            "cell",
            F.expr(
                "explode(sequence((beyond - weight) div cell_width, (beyond - 1) div cell_width))"
            ),
        )
        pool_stats_agg = F.collect_set(F.struct("pool", "tickets", "cell_width"))
        self._owners, metrics = broadcast_if_small_with_metrics(
            ranges_df, scales=pool_stats_agg
        )
        self._scales = {stats.pool: stats for stats in metrics["scales"]}

    @staticmethod
    def _assign_tickets(values: DataFrame) -> DataFrame:
        """Add ``beyond``, the exclusive end of each value's range. Hash buckets spread large pools across tasks."""
        bucketed_df = values.withColumn(
            "band", F.shiftright(F.xxhash64(*values.columns), 64 - _BAND_BITS)
        )
        pool_window = Window.partitionBy("pool")
        bucket_stats_df = (
            bucketed_df.groupBy("pool", "band")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("values"))
            .select(
                "pool",
                "band",
                (
                    F.sum("weight").over(pool_window.orderBy("band")) - F.col("weight")
                ).alias("before_band"),
                F.sum("weight").over(pool_window).alias("tickets"),
                ceil_div(
                    F.sum("weight").over(pool_window), F.sum("values").over(pool_window)
                ).alias("cell_width"),
            )
        )
        window = (
            Window.partitionBy("pool", "band")
            .orderBy(*values.columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = F.col("before_band") + F.sum("weight").over(window)
        return (
            bucketed_df.join(bucket_stats_df, ["pool", "band"])
            .withColumn("beyond", end)
            .drop("band", "before_band")
        )

    def draw(
        self, table: DataFrame, pool_name: str, random_hash: Column, name: str
    ) -> DataFrame:
        pool_id = self._numbers[pool_name]
        if pool_id not in self._scales:
            error = F.raise_error(
                F.lit(f"the pool {pool_name} has no value with a positive weight")
            )
            return table.withColumn(
                name, error.cast(self._owners.schema[f"value_{pool_id}"].dataType)
            )
        stats = self._scales[pool_id]
        ranges_df = self._owners.where(F.col("pool") == pool_id).select(
            F.struct("*").alias("__owner")
        )
        offset = F.pmod(random_hash, F.lit(stats.tickets))
        entry = F.col("__owner")
        same_bin = int_div(offset, stats.cell_width) == entry.cell
        sampled_df = table.join(
            ranges_df,
            same_bin & offset.between(entry.beyond - entry.weight, entry.beyond - 1),
        )
        return sampled_df.withColumn(name, entry[f"value_{pool_id}"]).drop("__owner")
