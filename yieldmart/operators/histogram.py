"""Scalable fitting of one-dimensional models using adaptive histogram refinement.

Spark aggregates each group's values into bins with exact weight, mean, squared error and range. A
solver then processes one group's bins in a task and flags those too wide to guarantee its result.
Only the rows in flagged bins are rebinned at a finer resolution. An iterative fit therefore costs a
few scans of the data, usually one, instead of a scan per iteration.

The first pass has ``_BINS_PER_LOG_UNIT`` bins per unit of ln(1 + |value|), or 19,000 bins for
values up to 10,000. A solver must request refinement based on a bin's share of the total, never for
row-level exactness, or the bin count would grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

import yieldmart
from yieldmart.operators.keyed import union_all
from yieldmart.operators.skew import salted_join
from yieldmart.sources.scratch import materialize

# Pickle solvers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(yieldmart)

_BINS_PER_LOG_UNIT = 2048
_SPLIT_FACTOR = 256
# Broadcast up to this many wide bins (a few megabytes) to avoid shuffling the input rows.
_MAX_BROADCAST_RANGES = 100_000


class Bins(NamedTuple):
    """One group's bins in ascending order, with one array per statistic. Ranges are disjoint."""

    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    squared_error: np.ndarray
    measure_min: np.ndarray
    measure_max: np.ndarray
    measure_sum: np.ndarray


class Solution(NamedTuple):
    """A solver's result rows and a mask of the bins to split before the result is valid."""

    rows: list[dict[str, Any]]
    too_wide: np.ndarray


Solver = Callable[[dict[str, Any], Bins], Solution]


def solve_on_bins(
    values: DataFrame, by: Sequence[str], solver: Solver, schema: str
) -> DataFrame:
    """Run ``solver`` on each group's histogram until no bins need refinement.

    Args:
        values: The ``by`` columns and a finite double ``value``. An optional integer ``weight`` is
            the row's frequency. An optional numeric ``measure``, such as the raw metric the value
            was derived from, is aggregated alongside it.
        by: The grouping columns.
        solver: Called with a group's key and bins.
        schema: The DDL schema of the solver's result rows.

    Returns:
        The ``by`` columns and the result rows of every group, read from scratch tables.
    """
    defaults = {"weight": lit(1), "measure": col("value")}
    values = values.withColumns(
        {k: v for k, v in defaults.items() if k not in values.columns}
    )
    values = values.select(*by, "value", *defaults, _initial_bin_edge("value"))
    bins = _aggregate_bins(values, by, "cell")
    results = []
    while True:
        observation = Observation()
        wide_count = expr("sum(array_size(filter(bins, bin -> bin.too_wide))) as wide")
        solved = materialize(
            _run_solver(bins, by, solver, schema).observe(observation, wide_count),
            "fit",
        )
        results.append(solved.select(*by, inline("rows")))
        if not observation.get["wide"]:
            return union_all(results)
        pending_bins = solved.select(*by, inline("bins"))
        refined_bins = _split_bins(
            values, pending_bins.where("too_wide"), observation.get["wide"], by
        )
        bins = (
            pending_bins.where(~col("too_wide"))
            .drop("too_wide")
            .unionByName(refined_bins)
        )


def _initial_bin_edge(value_col: str) -> Column:
    """Return the edge of the first-pass bin for each value in ``value_col``."""
    bin_idx = f"floor(log1p(abs({value_col})) * {_BINS_PER_LOG_UNIT})"
    return expr(
        f"signum({value_col}) * expm1({bin_idx} / {_BINS_PER_LOG_UNIT}) as cell"
    )


def _aggregate_bins(values: DataFrame, by: Sequence[str], edge_expr: str) -> DataFrame:
    # Sum offsets from the bin edge rather than raw values to avoid losing precision.
    offset_sum = "sum(weight * (value - edge))"
    squared_error = f"sum(weight * (value - edge) * (value - edge)) - {offset_sum} * {offset_sum} / sum(weight)"
    agg_exprs = [
        "min(value) as low",
        "max(value) as high",
        "sum(weight) as weight",
        f"least(greatest(edge + {offset_sum} / sum(weight), min(value)), max(value)) as mean",
        f"if(min(value) < max(value), abs({squared_error}), 0D) as squared_error",
        "min(measure) as measure_min",
        "max(measure) as measure_max",
        "sum(weight * double(measure)) as measure_sum",
    ]
    bins = values.withColumn("edge", expr(edge_expr)).groupBy(*by, "edge")
    return bins.agg(*map(expr, agg_exprs)).drop("edge")


def _split_bins(
    values: DataFrame, wide_bins: DataFrame, wide_count: int, by: Sequence[str]
) -> DataFrame:
    """Rebin the values in ``wide_bins``. Each bin yields at least two narrower bins."""
    ranges = wide_bins.select(*by, _initial_bin_edge("low"), "low", "high")
    if wide_count <= _MAX_BROADCAST_RANGES:
        candidates = values.join(broadcast(ranges), [*by, "cell"])
    else:
        candidates = salted_join(values, ranges, [*by, "cell"])
    in_range = candidates.where("value between low and high")
    fraction = (
        f"floor((value - low) / (high - low) * {_SPLIT_FACTOR}) / {_SPLIT_FACTOR}"
    )
    return _aggregate_bins(
        in_range, by, f"least(low + {fraction} * (high - low), high)"
    )


def _run_solver(
    bins: DataFrame, by: Sequence[str], solver: Solver, schema: str
) -> DataFrame:
    """Return one row per group, with either its result ``rows`` or its ``bins`` to refine."""
    bin_schema = bins.drop(*by).withColumn("too_wide", lit(True)).schema
    output_schema = (
        StructType([bins.schema[name] for name in by])
        .add("rows", ArrayType(StructType.fromDDL(schema)))
        .add("bins", ArrayType(bin_schema))
        .toNullable()
    )
    arrow_schema = to_arrow_schema(output_schema)

    def solve_group(group):
        key = group.select(by).slice(0, 1).to_pylist()[0]
        sorted_bins = group.drop_columns(by).sort_by("low")
        bin_stats = Bins(*(sorted_bins[name].to_numpy() for name in Bins._fields))
        rows, too_wide = solver(key, bin_stats)
        too_wide = too_wide & (bin_stats.low < bin_stats.high)
        if not too_wide.any():
            return pa.Table.from_pylist([{**key, "rows": rows}], arrow_schema)
        flagged = (
            sorted_bins.append_column("too_wide", [too_wide])
            .to_struct_array()
            .combine_chunks()
        )
        unsolved = pa.Table.from_pylist([key], arrow_schema).drop_columns("bins")
        bin_list = pa.ListArray.from_arrays([0, len(flagged)], flagged)
        return unsolved.append_column("bins", bin_list).cast(arrow_schema)

    return bins.groupBy(*by).applyInArrow(solve_group, output_schema)
