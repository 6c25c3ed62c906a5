"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, make_dt_interval


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    fraction = extract(lit("SECOND"), timestamp) % 1
    return timestamp - make_dt_interval(secs=fraction)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")
