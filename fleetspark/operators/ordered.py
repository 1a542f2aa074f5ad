"""Window functions that stay parallel on skewed keys.

A window partitioned by vehicle sends all of a vehicle's rows to one task, and one vehicle id can
account for a third of a table. This module detects hot keys by sampling and splits each into
consecutive blocks of roughly equal size. The window runs on each block independently, and state
from other blocks (their last value, their sum) is derived from one summary row per block. For other
keys, sampling is the only overhead. Results are exact regardless of the block boundaries.

    history = order_within_keys(telemetry, ["scooter_id"], ["ts", "event_id"])
    history.scan(previous_ts=previous_non_null("ts"), reading_no=row_number()).rows
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.basic import ColumnOrName, column, sort_key
from fleetspark.operators.ranges import (
    to_range_boundaries,
    assign_range_ids,
    sample_positions,
)

BLOCKS_PER_TASK = 4
SAMPLES_PER_BLOCK = 16
# Caps the sample, the boundary list and the broadcast block summaries, regardless of input size.
MAX_BLOCKS = 20_000

_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class BlockWindowFunction(NamedTuple):
    """A window function over ``value``, defined by four SQL templates for blockwise evaluation.

    ``within_block`` applies the function to one block's rows. ``block_summary`` aggregates a block
    to one value, ``across_blocks`` computes each block's carry-over from those summaries, and
    ``combined`` merges the within-block and cross-block results.
    """

    value: Column
    within_block: str
    block_summary: str
    across_blocks: str
    combined: str = "coalesce({within}, {across})"


def previous_non_null(value: ColumnOrName) -> BlockWindowFunction:
    """Return the last non-null value before the current row."""
    lag = "lag({value}) IGNORE NULLS OVER ({window})"
    return BlockWindowFunction(
        column(value),
        lag,
        "max_by({value}, _at) FILTER (WHERE {value} IS NOT NULL)",
        lag,
    )


def next_non_null(value: ColumnOrName) -> BlockWindowFunction:
    """Return the first non-null value after the current row."""
    lead = "lead({value}) IGNORE NULLS OVER ({window})"
    summary = "min_by({value}, _at) FILTER (WHERE {value} IS NOT NULL)"
    return BlockWindowFunction(column(value), lead, summary, lead)


def _running_aggregate(
    value: ColumnOrName, agg_func: str, combined: str
) -> BlockWindowFunction:
    summary = agg_func + "({value})"
    within, across = (
        f"{summary} OVER ({{window}} {frame})"
        for frame in (_RUNNING_FRAME, _PRECEDING_FRAME)
    )
    return BlockWindowFunction(column(value), within, summary, across, combined)


def running_sum(value: ColumnOrName) -> BlockWindowFunction:
    """Return the cumulative sum through the current row, or null if all values so far are null."""
    return _running_aggregate(
        value, "sum", "coalesce({within} + {across}, {within}, {across})"
    )


def running_min(value: ColumnOrName) -> BlockWindowFunction:
    """Return the cumulative minimum through the current row."""
    return _running_aggregate(value, "min", "least({within}, {across})")


def running_max(value: ColumnOrName) -> BlockWindowFunction:
    """Return the cumulative maximum through the current row."""
    return _running_aggregate(value, "max", "greatest({within}, {across})")


def running_count(condition: Column) -> BlockWindowFunction:
    """Return the cumulative count of rows matching ``condition`` through the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def partition_sum(value: ColumnOrName) -> BlockWindowFunction:
    """Return the sum over all rows with the same key."""
    total = f"sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME})"
    return BlockWindowFunction(
        column(value), total, "sum({value})", total, "coalesce({across}, {within})"
    )


@dataclass(frozen=True)
class Ordered:
    """Rows ordered within each key. ``_block`` is null for keys that are not split."""

    blocks: DataFrame
    keys: Sequence[str]
    is_cut: Column | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added by ``scan``, without the internal columns."""
        return self.blocks.drop("_at", "_block")

    def shuffled_once(self) -> "Ordered":
        """Repartition by block so that chained scans reuse one shuffle for their block summaries.

        Each scan would otherwise read the input twice. All columns are shuffled, so select first.
        """
        if self.is_cut is None:
            return self
        # Spark reuses an exchange only if every consumer reads the same rows and columns. This
        # always-true filter cannot be optimized away and blocks filter pushdown and column pruning.
        barrier = (F.spark_partition_id() >= 0) | (F.hash(*self.blocks.columns) == 0)
        return replace(
            self, blocks=self.blocks.repartition(*self.keys, "_block").filter(barrier)
        )

    def scan(self, **window_funcs: BlockWindowFunction) -> "Ordered":
        """Add a column per window function. Later scans can use them without another shuffle."""

        def render_sql(field: str, window: str = "", prefix: str = "") -> list[str]:
            templates = {
                name: getattr(func, field) for name, func in window_funcs.items()
            }
            return [
                sql.format(
                    value=name,
                    window=window,
                    within=f"_in_{name}",
                    across=f"_out_{name}",
                )
                + f" AS {prefix}{name}"
                for name, sql in templates.items()
            ]

        passthrough_cols = [
            f"`{name}`" for name in self.blocks.columns if name not in window_funcs
        ]
        inputs = self.blocks.withColumns(
            {name: func.value for name, func in window_funcs.items()}
        )
        if self.is_cut is None:
            window = _window_clause(self.keys, "_at")
            return replace(
                self,
                blocks=inputs.selectExpr(
                    *passthrough_cols, *render_sql("within_block", window)
                ),
            )

        block_keys = [*self.keys, "_block"]
        block_id = f"struct({', '.join(block_keys)}) AS _id"
        across_blocks = (
            inputs.filter(self.is_cut)
            .groupBy(*block_keys)
            .agg(*map(F.expr, render_sql("block_summary")))
            .selectExpr(
                block_id,
                *render_sql(
                    "across_blocks", _window_clause(self.keys, "_block"), "_out_"
                ),
            )
        )
        within_block = inputs.selectExpr(
            *passthrough_cols,
            block_id,
            *render_sql("within_block", _window_clause(block_keys, "_at"), "_in_"),
        )
        # Safe to broadcast: one row per block of a hot key, at most twice the number of boundaries.
        joined = within_block.join(F.broadcast(across_blocks), "_id", "left")
        return replace(
            self, blocks=joined.selectExpr(*passthrough_cols, *render_sql("combined"))
        )


def order_within_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Ordered:
    """Prepare ``df`` for scans within each key, sorted by ``order_by`` ascending with nulls first.

    ``order_by`` must break all ties that affect the result. With no keys, all rows form a single
    sequence. ``df`` is read more than once, so materialize it if it is expensive to compute.
    """
    key_hash = f"xxhash64({', '.join(keys) or 0})"
    df = df.withColumn("_at", sort_key(order_by))
    with_position = df.withColumn(
        "_position", F.expr(f"struct({key_hash} AS key, _at)")
    )
    boundaries = _find_block_boundaries(with_position)
    if not boundaries:
        return Ordered(df, keys)
    hot_key_hashes = sorted(
        {f"{json.loads(boundary)['key']}L" for boundary in boundaries}
    )
    is_hot_key = F.expr(f"{key_hash} IN ({', '.join(hot_key_hashes)})")
    return Ordered(
        assign_range_ids(with_position, boundaries, "_block", is_hot_key).drop(
            "_position"
        ),
        keys,
        is_hot_key,
    )


def _find_block_boundaries(df: DataFrame) -> list[str]:
    """Return a boundary every ``SAMPLES_PER_BLOCK`` sampled rows per key; smaller keys get none."""
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sample_positions(
        df, min(num_tasks * BLOCKS_PER_TASK, MAX_BLOCKS) * SAMPLES_PER_BLOCK
    )
    row_num = F.row_number().over(
        Window.partitionBy("_position.key").orderBy("_position")
    )
    is_boundary = row_num % SAMPLES_PER_BLOCK == 0
    return to_range_boundaries(
        sample.withColumn("ends_block", is_boundary).filter("ends_block")
    )


def _window_clause(keys: Sequence[str], order_by: str) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition}ORDER BY {order_by}"
