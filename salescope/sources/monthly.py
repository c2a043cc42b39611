"""A table stored by calendar month, of which single months are replaced.

``<path>/lines/version=V/month=M`` holds a month as version V wrote it, and ``<path>/versions``
lists which months each version wrote.  The newest version that lists a month holds it.  A version
is listed after its rows are written, so readers never see half of it, and a writer that stopped
before that leaves nothing to clean up.  One writer at a time; paths may be in any store that
Spark reads.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.session import read_if_written

VERSIONS = StructType().add("version", "long").add("month", "integer").add("digest", "long").add("empty", "boolean")
#: The month of rows without a date.
UNDATED = -1


def month_of(date: Column) -> Column:
    """Months since year 0."""
    return F.coalesce(F.year(date) * 12 + F.month(date) - 1, F.lit(UNDATED)).cast("int")


def digests_by_month(rows: DataFrame, month: Column) -> dict[int, int]:
    """A number for the rows of each month, equal for the same rows in any order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))
    return {r[0]: r[1] for r in rows.groupBy(month).agg(F.pmod(total, F.lit(1 << 62)).cast("long")).collect()}


@dataclass
class MonthlyTable:
    path: str
    schema: StructType

    def versions(self, spark: SparkSession) -> list[int]:
        listed = read_if_written(spark, f"{self.path}/versions", VERSIONS)
        return [] if listed is None else sorted(r[0] for r in listed.select("version").distinct().collect())

    def months(self, spark: SparkSession) -> dict[int, tuple[int, int | None]]:
        """The version that holds each month, and the digest that it was written with."""
        listed = read_if_written(spark, f"{self.path}/versions", VERSIONS)
        if listed is None:
            return {}
        newest = listed.groupBy("month").agg(F.max(F.struct("version", "digest", "empty")).alias("at")).where("not at.empty").collect()
        return {r["month"]: (r["at"]["version"], r["at"]["digest"]) for r in newest}

    def read(self, spark: SparkSession, only: set[int] | None = None) -> DataFrame:
        """The rows of all months, or of ``only`` some."""
        held = [f"{self.path}/lines/version={v}/month={m}" for m, (v, _) in self.months(spark).items() if only is None or m in only]
        return spark.read.schema(self.schema).parquet(*held) if held else spark.createDataFrame([], self.schema)

    def written_by(self, spark: SparkSession, version: int) -> DataFrame:
        """The rows of all months that a version wrote."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/lines/version={version}")

    def replace(self, rows: DataFrame, month: Column, digests: dict[int, int | None], emptied: set[int] = frozenset()) -> None:
        """Store ``rows`` as the new content of the months in ``digests``, each of which has some.

        The ``emptied`` months lose theirs.
        """
        spark = rows.sparkSession
        version = max([time.time_ns(), *[v + 1 for v in self.versions(spark)[-1:]]])
        dealt = rows.withColumn("month", month).hint("rebalance", "month")
        dealt.write.partitionBy("month").parquet(f"{self.path}/lines/version={version}")
        listed = [(version, m, d, False) for m, d in digests.items()] + [(version, m, None, True) for m in emptied]
        spark.createDataFrame(listed, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
