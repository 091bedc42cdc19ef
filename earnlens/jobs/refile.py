"""Repartition a valuation table to suit its current size.

An update rewrites every partition it touches, and a read scans every partition that could match.
A table that has gained many tickers therefore needs more buckets than it was created with.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.sources.keyed_table import FILE_ROWS
from earnlens.sources.layout import Filing, Grain
from earnlens.sources.sql_names import publish_views
from earnlens.sources.valuation_table import ValuationTable

log = logging.getLogger(__name__)


def refile(
    table: ValuationTable,
    granularity: Grain | None = None,
    buckets: int | None = None,
    table_name: str | None = None,
) -> Filing:
    """Repartition the table by `granularity` and `buckets`.

    These default to the table's current granularity and the result of `choose_bucket_count`.
    Rows, reports, and catch-up and streaming progress are preserved. The operation is atomic, and
    a table that already has this partition spec is not rewritten. The views for `table_name` are
    recreated; any other views fail, rather than miss rows, until the setup is rerun for them.
    """
    if buckets is not None and buckets < 1:
        raise ValueError("a table needs at least one bucket")
    granularity = granularity or table.marker().filing.grain
    partition_spec = Filing(
        granularity, buckets or choose_bucket_count(table.read(), granularity)
    )
    table.refile(partition_spec)
    if table_name:
        publish_views(table, table_name)
    log.info("%s is filed by %s in %d buckets", table.path, *partition_spec)
    return partition_spec


def choose_bucket_count(
    df: DataFrame, granularity: Grain, cell_rows: int = FILE_ROWS
) -> int:
    """Return a bucket count that gives the largest period at most about `cell_rows` per bucket.

    The count is rounded up to a power of two, so that scheduled repartitioning only rewrites a
    table once it has doubled in size. It is never less than the default for a new table.
    """
    period_counts_df = df.groupBy(
        F.expr(Filing(granularity).period_sql("date"))
    ).count()
    required_buckets = math.ceil(
        (period_counts_df.agg(F.max("count")).first()[0] or 1) / cell_rows
    )
    return max(1 << (required_buckets - 1).bit_length(), Filing().buckets)
