"""Catalog views that expose a valuation table to SQL users."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import SparkSession

from earnlens.analytics.views import NEWEST_VIEW, SQL_VIEWS, YEAR_OVER_YEAR_BY_DATE_VIEW
from earnlens.errors import TableNameConflictError
from earnlens.sources.keyed_table import KeyedTable
from earnlens.sources.landing import empty_dataframe

# The view property that identifies the view's source table.
_SOURCE_TABLE_PROPERTY = "earnlens.table"
# No manifest references this partition. It sorts first, so Spark infers the schema from its empty file.
_SCHEMA_PARTITION_PATH = "data/edition=0-columns/period=0/bucket=0"

# Spark lists a query's files in the order the query references them. The manifest comes first, so
# every edition in it is complete by the time the data is listed. Its subquery prunes partitions.
# A writer may archive the older of two listed manifests before it is read, which is harmless.
#
# The bucket predicate and the calendar join match every row and exist only for partition pruning.
# The optimizer folds a user's `ticker = ...` filter into a constant bucket. It also propagates any
# `date` predicate to the calendar, whose remaining periods drive dynamic partition pruning. Both
# would silently drop rows if the partition spec changed, so the query fails in that case.
_CURRENT_ROWS_SQL = """
WITH newest_file AS (
    SELECT from_json(
        coalesce(max_by(value, _metadata.file_name), raise_error('the marker is gone')),
        'filing array<string>, editions map<string, array<string>>'
    ) AS said
    FROM text.`{path}/current` WITH (ignoreMissingFiles = true)
), marker AS (
    SELECT if(
        said.filing = array('{filing.grain}', '{filing.buckets}'),
        said.editions,
        raise_error('the table has been refiled; run its setup again to renew this view')
    ) AS editions
    FROM newest_file
), calendar AS (
    SELECT day, {period_of_day} AS period
    FROM marker
    LATERAL VIEW explode(array_distinct(transform(map_keys(editions), p -> {year_of_p}))) AS year
    LATERAL VIEW explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day
)
SELECT /*+ BROADCAST(calendar) */ {columns}
FROM parquet.`{path}/data` AS stored
LEFT SEMI JOIN calendar ON stored.date = calendar.day AND stored.period = calendar.period
WHERE edition = get(try_element_at((SELECT editions FROM marker), string(period)), bucket)
    AND bucket = {bucket_of_ticker}
"""
# A manifest never lists empty partitions, so the latest row is always in its last period.
_LATEST_PERIOD_FILTER = """
    AND period = (SELECT array_max(transform(map_keys(editions), p -> int(p))) FROM marker)
"""


def publish_views(table: KeyedTable, name: str, temporary: bool = False) -> None:
    """Create or replace the view `name` and its derived views (see `register_views`).

    The views are read-only and resolve the table's manifest on every query, so they reflect each
    commit atomically. Filtering on one ticker, or on dates in `name` or `<name>_yoy_by_date`, scans
    only the matching partitions, and `<name>_newest` scans only the latest period. After a
    `refile`, the views fail until this is called again.
    """
    spark = table.spark
    partition_spec = table.layout.filing
    # Spark may redact a property that contains a path, so store a hash of the path instead.
    table_id = uuid5(NAMESPACE_URL, table.path).hex
    if not temporary and spark.catalog.tableExists(name):
        if (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _SOURCE_TABLE_PROPERTY
            )
            != table_id
        ):
            raise TableNameConflictError(
                f"{name} names something other than {table.path}"
            )
    if not table.marker().number:
        table.rewrite([], lambda df: df)
    if not (
        temporary
        and table.cells()
        or table.folder.exists(f"{_SCHEMA_PARTITION_PATH}/_SUCCESS")
    ):
        schema_writer = empty_dataframe(spark, table.layout.schema).write.mode("append")
        schema_writer.parquet(f"{table.path}/{_SCHEMA_PARTITION_PATH}")

    snapshot_sql = _CURRENT_ROWS_SQL.format(
        path=table.path.replace("`", "``"),
        filing=partition_spec,
        columns=", ".join(table.layout.columns.names),
        bucket_of_ticker=partition_spec.bucket_sql("ticker"),
        period_of_day=partition_spec.period_sql("day"),
        year_of_p=partition_spec.year_sql("int(p)"),
    )
    permanent_view = (
        f"VIEW {name} TBLPROPERTIES ('{_SOURCE_TABLE_PROPERTY}' = '{table_id}')"
    )
    spark.sql(
        f"CREATE OR REPLACE {f'TEMPORARY VIEW {name}' if temporary else permanent_view} AS {snapshot_sql}"
    )
    pruned_queries = {
        "newest": NEWEST_VIEW.format(table=f"({snapshot_sql}{_LATEST_PERIOD_FILTER})"),
        "yoy_by_date": YEAR_OVER_YEAR_BY_DATE_VIEW.format(table=name),
    }
    register_views(spark, name, pruned_queries)


def register_views(
    spark: SparkSession, name: str, overrides: Mapping[str, str] | None = None
) -> None:
    """Create or replace `<name>_<suffix>` views from `SQL_VIEWS`, updated with `overrides`."""
    view_type = "TEMPORARY VIEW" if spark.catalog.getTable(name).isTemporary else "VIEW"
    queries = {suffix: query.format(table=name) for suffix, query in SQL_VIEWS.items()}
    for suffix, query in {**queries, **(overrides or {})}.items():
        spark.sql(f"CREATE OR REPLACE {view_type} {name}_{suffix} AS {query}")
