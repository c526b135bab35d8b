"""A dimension that keeps its history: one row per version of a member.

Exports are loaded in date order. A member gets a new version when an export shows other
values than its latest version; the version before ends on the day before. Ended versions
are only ever appended, and the latest ones are written anew with each load. The day of the
load is recorded last, so a load that stops midway leaves nothing that readers see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.keys import assign_keys
from lakewright.plans.dimensions import customer_type
from lakewright.session import new_workspace
from lakewright.sources.tables import read_if_written, write_layer


class History:
    """Versions of the members of one dimension, in a folder of shared storage.

    ``member`` identifies a member, ``tracked`` are the columns whose changes start a
    version, and ``key`` names the surrogate key of a version, which never changes.
    """

    def __init__(self, spark: SparkSession, root: str, member: str, tracked: list[str], key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.member, self.tracked, self.key = member, tracked, key

    def _loaded(self) -> list[dt.date]:
        """Days of the exports loaded so far."""
        loads = read_if_written(self.spark, f"{self.root}/loads")
        return sorted(r.day for r in loads.collect()) if loads is not None else []

    def _stored(self, table: str, columns: str, days: list[dt.date]) -> DataFrame:
        values = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in
                           self.spark.read.parquet(f"{self.root}/latest/load={days[0]}").select(self.member, *self.tracked).schema)
        schema = f"{self.key} bigint, {values}, valid_from date{columns}, load date"
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}").where(F.col("load").isin(days)).drop("load")

    def load(self, export: DataFrame, day: dt.date) -> None:
        """Add what an export of ``day`` shows. Members that it lacks stay as they are.

        An export has one row for each member. One that was loaded before changes nothing;
        a new one must be later than all others.
        """
        days = self._loaded()
        if day in days:
            return
        if days and day < days[-1]:
            raise ValueError(f"the export of {day} comes after that of {days[-1]}")
        export = export.where(F.col(self.member).isNotNull()).select(self.member, *self.tracked)
        begins = F.lit(day).alias("valid_from")
        if days:
            latest = self._stored("latest", "", days[-1:])
        else:
            latest = export.limit(0).select(F.lit(0).cast("bigint").alias(self.key), "*", begins)
        old = F.struct(*[F.col(f"old.{c}").alias(c) for c in self.tracked])
        met = write_layer(
            latest.select(self.member, F.struct("*").alias("old"))
            .join(export.select(self.member, F.struct(*self.tracked).alias("new")), self.member, "full")
            .withColumn("changed", F.col("new").isNotNull() & (F.col("old").isNull() | ~old.eqNullSafe(F.col("new")))),
            f"{new_workspace(self.spark, 'history')}/met")

        top = met.agg(F.coalesce(F.max(f"old.{self.key}"), F.lit(0))).first()[0]
        begun = assign_keys(met.where("changed").select(self.member, "new.*", begins), [self.member], self.key, top + 1)
        latest = met.where("not changed").select("old.*").unionByName(begun)
        ended = met.where("changed and old is not null").select("old.*", F.date_sub(F.lit(day), 1).alias("valid_to"))
        for table, rows in (("ended", ended), ("latest", latest)):
            rows.write.mode("overwrite").parquet(f"{self.root}/{table}/load={day}")
        self.spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(f"{self.root}/loads")

    def read(self) -> DataFrame:
        """All versions: key, member, tracked columns, valid_from, valid_to (null for the latest) and is_current."""
        days = self._loaded()
        if not days:
            raise FileNotFoundError(f"no export was loaded into {self.root}")
        latest = self._stored("latest", "", days[-1:]).withColumn("valid_to", F.lit(None).cast("date"))
        return (latest.unionByName(self._stored("ended", ", valid_to date", days))
                .withColumn("is_current", F.col("valid_to").isNull()))


def customer_history(spark: SparkSession, root: str) -> History:
    """The history of the customer dimension: a customer's type and territory."""
    return History(spark, root, "customer_id", ["customer_type", "territory_id"], "customer_key")


def customer_versions(customers: DataFrame) -> DataFrame:
    """A typed customer export as ``customer_history`` takes it."""
    return customers.dropDuplicates(["customerid"]).select(F.col("customerid").alias("customer_id"), customer_type(),
                                                           F.col("territoryid").alias("territory_id"))


def version_on(facts: DataFrame, day: str, versions: DataFrame, member: str, values: list[str]) -> DataFrame:
    """Add to each fact the version of its member in force on ``day``, as struct ``version``.

    Versions of a member follow each other without gaps. A day before the first takes the
    first; a null or unknown member gives null. A member's versions are gathered into one
    row before the join, so no fact is lost or doubled, and a member with a large share of
    all facts can be split over tasks.
    """
    listed = versions.where(F.col(member).isNotNull()).groupBy(F.col(member).alias("_member")).agg(
        F.array_sort(F.collect_list(F.struct("valid_from", *values))).alias("_versions"))
    reached = F.filter("_versions", lambda v: v.valid_from <= F.col(day))
    return (facts.join(listed, F.col(member) == F.col("_member"), "left")
            .withColumn("version", F.coalesce(F.try_element_at(reached, F.lit(-1)), F.get("_versions", F.lit(0))))
            .drop("_member", "_versions"))


def sales_customer_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Every dated sale with the type and territory that its customer had on the order day."""
    dated = sales.where(F.col("order_date").isNotNull()).select(
        "sales_line_id", "customer_id", F.to_date("order_date").alias("order_day"), "line_total")
    found = version_on(dated, "order_day", versions, "customer_id", ["customer_type", "territory_id"])
    return found.select("sales_line_id", "customer_id", "order_day", "version.valid_from",
                        F.coalesce("version.customer_type", F.lit("Unknown")).alias("customer_type"),
                        "version.territory_id", "line_total")
