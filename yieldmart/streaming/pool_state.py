"""Stateful per-pool streaming operators backed by Spark's state store.

A micro-batch accesses state only for the pools it contains and emits only changes. Points are
pre-aggregated to one per pool and day before the shuffle, which limits skew from pools that report
frequently. Internally, points are encoded as integers: dates as days since the Unix epoch, and
yields as fixed-point values.

A Python worker buffers the state of every pool it has processed until its output fills an Arrow
batch. Each pool therefore emits one row, with an empty payload if nothing changed, and these
streams are started with ``SMALL_ARROW_BATCH_CONFIG``. This keeps worker memory independent of the
number of pools.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    get,
    lit,
    sequence,
    size,
    to_date,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from yieldmart.operators.series import LAGGED_MEASURES
from yieldmart.tables import LAGS, PERCENT, POINT_MEASURES

# Pickle this module by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}

_POINT_FIELDS = ["day", "id", *POINT_MEASURES]
_UNITS_PER_PERCENT = 100_000
# The days seen for a pool, stored as a bitmap starting at its first day.
_DAY_BITMAP_SCHEMA = "first_day long, days binary"
_POINTS_PER_CHUNK = 1 << 16
# Row offsets of the emitted points, counting back from the latest point.
_REPORTED_LAGS = sorted({0, *LAGS})


def new_days(points: DataFrame) -> DataFrame:
    """Deduplicate a stream of staged points, keeping the first to arrive per pool and ``date_``.

    Within a micro-batch, the point with the lowest ``id`` is kept.
    """

    def emit_new_days(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        seen_days = _unpack_days(*(state.getOption or ()))
        incoming_points = _read_incoming_points(pdfs)
        new_points = incoming_points[~np.isin(incoming_points[:, 0], seen_days)]
        if len(new_points):
            state.update(_pack_days(np.append(seen_days, new_points[:, 0])))
        yield pd.DataFrame({"pool_id": key, "figures": [new_points.ravel()]})

    offsets = sequence(lit(0), size("figures") - 1, lit(len(_POINT_FIELDS)))
    return (
        _by_pool(
            points,
            emit_new_days,
            "pool_id string, figures array<long>",
            _DAY_BITMAP_SCHEMA,
            "append",
        )
        .withColumn("place", explode(offsets))
        .withColumns(_point_columns_at(col("place")))
        .drop("figures", "place")
    )


def compute_lag_updates(points: DataFrame) -> DataFrame:
    """Emit the point count, latest point and lags for each pool changed by a micro-batch.

    The state holds each pool's seen days and the points within the maximum lag. Days are never
    removed, so a point that falls outside that window is never needed again.
    """

    def update_lag_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        *packed_days, packed_points = state.getOption or (b"",)
        seen_days = _unpack_days(*packed_days)
        stored_points = _unpack_points(packed_points)
        incoming_points = _read_incoming_points(pdfs)
        days = np.union1d(seen_days, incoming_points[:, 0])
        latest_points = _deduplicate_by_day(
            np.vstack([stored_points, incoming_points])
        )[::-1][: max(LAGS) + 1]
        lags = []
        if len(days) > len(seen_days) or not np.array_equal(
            latest_points, stored_points
        ):
            state.update((*_pack_days(days), latest_points.astype("<i8").tobytes()))
            lags = [lag for lag in _REPORTED_LAGS if lag < len(latest_points)]
        yield pd.DataFrame(
            {
                "pool_id": key,
                "points": len(days),
                "figures": [latest_points[lags].ravel()],
            }
        )

    output_schema = "pool_id string, points long, figures array<long>"
    state_schema = f"{_DAY_BITMAP_SCHEMA}, recent binary"
    lag_cols = {
        f"{prefix}lag{lag}d": _point_columns_at(
            lit(_REPORTED_LAGS.index(lag) * len(_POINT_FIELDS))
        )[measure]
        for lag in LAGS
        for prefix, measure in LAGGED_MEASURES.items()
    }
    updates_df = _by_pool(
        points, update_lag_state, output_schema, state_schema, "update"
    )
    return updates_df.withColumns({**_point_columns_at(lit(0)), **lag_cols}).drop(
        "figures"
    )


def _by_pool(
    points: DataFrame, update: Callable, result: str, memory: str, mode: str
) -> DataFrame:
    encoded_measures = {
        name: (col(name) * (_UNITS_PER_PERCENT if dtype == PERCENT else 1)).cast("long")
        for name, dtype in POINT_MEASURES.items()
    }
    epoch_day = unix_date(to_date("ts")).cast("long")
    points = points.withColumns({"day": epoch_day, **encoded_measures}).select(
        "pool_id", *_POINT_FIELDS
    )
    return (
        points.mapInArrow(_preaggregate_by_day, "pool_id string, packed binary")
        .groupBy("pool_id")
        .applyInPandasWithState(
            update, result, memory, mode, GroupStateTimeout.NoTimeout
        )
        .where(size("figures") > 0)
    )


def _point_columns_at(place: Column) -> dict[str, Column]:
    """Decode the point at offset ``place`` in ``figures`` into columns, null if out of bounds."""
    columns = {
        name: get("figures", place + index) for index, name in enumerate(_POINT_FIELDS)
    }
    for name, dtype in POINT_MEASURES.items():
        if dtype == PERCENT:
            columns[name] = (
                columns[name].cast("decimal(8,0)") / _UNITS_PER_PERCENT
            ).cast(dtype)
    return {"date_": date_from_unix_date(columns.pop("day").cast("int")), **columns}


def _preaggregate_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply map-side partial aggregation, which Spark doesn't do for custom stateful operators."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _POINTS_PER_CHUNK:
            yield _pack_by_pool(pa.Table.from_batches(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield _pack_by_pool(pa.Table.from_batches(buffer))


def _pack_by_pool(rows: pa.Table) -> pa.RecordBatch:
    """Return one row per pool, with each day's lowest-id point serialized into ``packed``."""
    pool_ids = (
        rows["pool_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    points = np.column_stack(
        [rows[name].to_numpy().astype(np.int64) for name in _POINT_FIELDS]
    )
    pool_indices = pool_ids.indices.to_numpy()
    sort_order = np.lexsort((points[:, 1], points[:, 0], pool_indices))
    pool_indices = pool_indices[sort_order]
    points = points[sort_order]
    is_first = np.append(
        True, (np.diff(pool_indices) != 0) | (np.diff(points[:, 0]) != 0)
    )
    pool_series = np.split(
        points[is_first].astype("<i8"),
        np.flatnonzero(np.diff(pool_indices[is_first])) + 1,
    )
    packed = pa.array([series.tobytes() for series in pool_series], pa.binary())
    return pa.record_batch([pool_ids.dictionary, packed], ["pool_id", "packed"])


def _unpack_points(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<i8").reshape(-1, len(_POINT_FIELDS))


def _read_incoming_points(pdfs: Iterable[pd.DataFrame]) -> np.ndarray:
    points = np.zeros((0, len(_POINT_FIELDS)), np.int64)
    for pdf in pdfs:
        points = _deduplicate_by_day(
            np.vstack([points, _unpack_points(b"".join(pdf["packed"]))])
        )
    return points


def _deduplicate_by_day(points: np.ndarray) -> np.ndarray:
    """Return the lowest-id point for each day, sorted by day in ascending order."""
    points = points[np.argsort(points[:, 1])]
    return points[np.unique(points[:, 0], return_index=True)[1]]


def _pack_days(days: np.ndarray) -> tuple[int, bytes]:
    return int(days.min()), np.packbits(np.bincount(days - days.min()) > 0).tobytes()


def _unpack_days(first_day: int = 0, bitmap: bytes = b"") -> np.ndarray:
    return first_day + np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
