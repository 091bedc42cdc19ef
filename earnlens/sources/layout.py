"""Table keys and partitioning."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampType


class Grain(StrEnum):
    """The time span of a partition period. Periods are encoded as yyyy, yyyymm or yyyymmdd."""

    YEAR = "year"
    MONTH = "month"
    DAY = "day"


_PERIOD_YEAR_MULTIPLIER = {Grain.YEAR: 1, Grain.MONTH: 100, Grain.DAY: 10_000}
_PERIOD_SQL = {
    Grain.YEAR: "year({0})",
    Grain.MONTH: "year({0}) * 100 + month({0})",
    Grain.DAY: "year({0}) * 10000 + month({0}) * 100 + day({0})",
}


class Filing(NamedTuple):
    """How a table is partitioned: by time period and by hash bucket of its first key column.

    An update rewrites every affected partition, so aim for at most about 100 MB per partition.
    """

    grain: Grain = Grain.YEAR
    buckets: int = 4

    def period(self, day: date) -> int:
        yyyymmdd = day.year * 10_000 + day.month * 100 + day.day
        return yyyymmdd * _PERIOD_YEAR_MULTIPLIER[self.grain] // 10_000

    def period_sql(self, date_expr: str) -> str:
        """Return SQL that computes the period of `date_expr`."""
        return _PERIOD_SQL[self.grain].format(date_expr)

    def year_sql(self, period_expr: str) -> str:
        """Return SQL that extracts the year from `period_expr`."""
        return f"int(floor({period_expr} / {_PERIOD_YEAR_MULTIPLIER[self.grain]}))"

    def bucket_sql(self, key_expr: str) -> str:
        """Return SQL that computes the hash bucket of `key_expr`."""
        return f"int(pmod(xxhash64({key_expr}), {self.buckets}))"


# Suits streaming jobs, which update a few recent rows at a time.
MONTHLY_PARTITION_SPEC = Filing(Grain.MONTH)


class Partition(NamedTuple):
    """One partition of a table."""

    period: int
    bucket: int

    @classmethod
    def at(cls, path: str) -> Partition:
        """Parse the partition from the path of its directory or of a file inside it."""
        return cls._make(
            map(int, re.findall(r"period=(-?\d+)/bucket=(-?\d+)", path)[-1])
        )

    @property
    def folder(self) -> str:
        return f"period={self.period}/bucket={self.bucket}"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, its key, and the date or timestamp column that determines a row's period.

    Rows with the same key must have the same `time` value. If `time` is None, all use period 0.
    """

    schema: str
    key: list[str]
    time: str | None = "date"
    filing: Filing = Filing()

    @cached_property
    def columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def cell_columns(self) -> dict[str, Column]:
        """Return the column expressions that compute a row's `Partition`."""
        first_key = self.columns[self.key[0]]
        typed_key = f"CAST(`{first_key.name}` AS {first_key.dataType.simpleString()})"
        period = F.expr(self.filing.period_sql(self._day())) if self.time else F.lit(0)
        return {
            "period": F.zeroifnull(period),
            "bucket": F.expr(self.filing.bucket_sql(typed_key)),
        }

    def _day(self) -> str:
        if isinstance(self.columns[self.time].dataType, TimestampType):
            return (
                f"date_from_unix_date(int(floor(unix_seconds(`{self.time}`) / 86400)))"
            )
        return f"`{self.time}`"


def disable_numeric_dictionary_options(schema: StructType) -> dict[str, bool]:
    """Return Parquet options that disable dictionary encoding for numeric columns.

    Numeric values rarely repeat often enough to justify building a dictionary.
    """
    numeric_columns = (
        field.name for field in schema if isinstance(field.dataType, NumericType)
    )
    return {f"parquet.enable.dictionary#{name}": False for name in numeric_columns}
