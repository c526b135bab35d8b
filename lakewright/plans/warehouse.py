"""Insert-only warehouse on Parquet with all-or-nothing batches.

Every table lives under ``<root>/<table>/generation=G/batch_key=N/attempt=A``. A
load writes the new rows of every table under its own attempt and writes the
``dim_batch`` row, which names the attempt, last. Readers see only attempts that
have a ``dim_batch`` row, so a load that stops midway leaves no visible trace,
whichever tables the next load of that batch holds. A full refresh starts a new generation
at batch 1. One writer at a time is assumed.

Dimensions match members on their natural key: stored members never change,
new members are numbered after the stored maximum, and facts are resolved
against the stored keys. Facts insert rows whose natural key is new, once
per key, rejecting NULL or blank keys. Rows of ``DATED`` facts lie in a folder for each
month, so a load compares its keys with those of its own months only.

Stored rows are never changed in place. A load that revises facts records the keys of rows
that no longer hold under ``<table>_removed``; readers leave out rows of earlier batches
with these keys.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.concurrent import run_all
from lakewright.operators.keys import UNKNOWN_KEY, assign_keys
from lakewright.plans.model import CONTRACT, DIMENSION_ORDER, FACT_ORDER, FOREIGN_KEYS
from lakewright.session import new_workspace
from lakewright.sources.tables import read_if_written, write_layer

#: Facts whose rows keep their date for good.
DATED = ("fact_sales",)

BATCH_SCHEMA = ("batch_id bigint, as_of_date date, window_label string, loaded_at timestamp, "
                "stream_batch_id bigint, attempt string, last_keys map<string, bigint>")


@dataclass
class LoadResult:
    batch_id: int
    rows_added: dict
    rows_rejected: dict = field(default_factory=dict)


class Warehouse:
    """A warehouse rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # reading ----------------------------------------------------------------
    def _raw(self, table: str) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/{table}")

    def batches(self, generation: int | None = None) -> DataFrame:
        """Committed batches of the current (or given) generation, in order."""
        raw = self._raw("dim_batch")
        if raw is None:
            return self.spark.createDataFrame([], BATCH_SCHEMA + ", batch_key bigint, generation int")
        gen = self.generation() if generation is None else generation
        return raw.where(F.col("generation") == gen).orderBy("batch_id")

    def generation(self) -> int:
        raw = self._raw("dim_batch")
        if raw is None:
            return 1
        g = raw.agg(F.max("generation").alias("g")).first()["g"]
        return int(g) if g is not None else 1

    def committed(self) -> list[int]:
        """Committed batch ids (one small collected column)."""
        return [r["batch_id"] for r in self.batches().select("batch_id").collect()]

    def read(self, table: str, batches: list[int] | None = None,
             generation: int | None = None, months: list[int] | None = None) -> DataFrame | None:
        """Rows of committed batches only; None when the table was never written.

        Rows that one of these batches removed are left out. All other filters are on
        partition columns, so only committed partitions are listed and scanned;
        ``months`` (year and month as one number) narrows a dated fact to these.
        """
        rows = self._committed_rows(table, batches, generation)
        if rows is None:
            return None
        if table in DATED:
            rows = (rows if months is None else rows.where(F.col("month").isin(months))).drop("month")
        removed = self._committed_rows(f"{table}_removed", batches, generation) if table in FACT_ORDER else None
        if removed is None:
            return rows
        keys = CONTRACT[table].natural_key
        last = removed.groupBy(*keys).agg(F.max("batch_key").alias("removed_by"))
        gone = [rows[k] == last[k] for k in keys] + [rows["batch_key"] < last["removed_by"]]
        return rows.join(last, gone, "left_anti")

    def _committed_rows(self, table: str, batches: list[int] | None, generation: int | None) -> DataFrame | None:
        raw = self._raw(table)
        if raw is None:
            return None
        gen = self.generation() if generation is None else generation
        attempts = [r["attempt"] for r in self.batches(gen).select("batch_id", "attempt").collect()
                    if batches is None or r["batch_id"] in batches]
        return raw.where((F.col("generation") == gen) & F.col("attempt").isin(attempts)).drop("attempt")

    def _last_keys(self) -> dict[str, int]:
        """The last key given to each fact, as the latest batch recorded it."""
        latest = self.batches().orderBy(F.desc("batch_id")).select("last_keys").first()
        return dict(latest.last_keys or {}) if latest else {}

    # writing ----------------------------------------------------------------
    def _path(self, table: str, generation: int, batch_id: int, attempt: str | None = None) -> str:
        folder = f"{self.root}/{table}/generation={generation}/batch_key={batch_id}"
        return f"{folder}/attempt={attempt}" if attempt else folder

    def _write(self, table: str, df: DataFrame, generation: int, batch_id: int,
               attempt: str | None = None) -> dict:
        """Write one batch partition of a table; returns the number of rows written and,
        for a fact, its last key, both observed during the write."""
        obs = Observation(f"rows_{table}_{generation}_{batch_id}")
        last = F.max(CONTRACT[table].primary_key) if table in FACT_ORDER else F.lit(None)
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows"), last.alias("last_key")).write.mode("overwrite")
        if table in DATED:
            writer = writer.partitionBy("month")
        writer.parquet(self._path(table, generation, batch_id, attempt))
        return obs.get

    def load(self, model: dict[str, DataFrame], as_of: dt.date, window_label: str,
             loaded_at: dt.datetime | None = None, full_refresh: bool = False,
             stream_batch_id: int | None = None, fact_keys: dict | None = None,
             revise: dict[str, DataFrame] | None = None, stop_after: str | None = None) -> LoadResult:
        """Load one batch: new dimension members, then new fact rows, then the
        batch row that commits them all.

        ``fact_keys`` overrides a fact's natural key (for example
        ``{"fact_inventory": ("inv_bk", "date_key")}`` lets stock snapshots
        accumulate). ``revise`` names facts whose staged rows are all there is for some
        values, such as ``{"fact_sales": orders}`` with their ``sales_order_id``: stored rows
        of these that are missing or differ now are removed, and replaced by the staged ones.
        ``stop_after`` names a table after which the load stops
        before committing, to exercise recovery.
        """
        current = self.generation()
        has_batches = self._raw("dim_batch") is not None
        gen = current + (1 if full_refresh and has_batches else 0)
        stored_batches = [] if full_refresh else self.committed()
        batch_id = (max(stored_batches) + 1) if stored_batches else 1
        # Starts with a letter, so that no reader takes it for a number.
        attempt = f"a{uuid.uuid4().hex}"
        added, rejected = {}, {}
        stored_dims = {}

        def load_dimension(name):
            stored = None if full_refresh or not stored_batches else \
                self.read(name, stored_batches, gen)
            rows = self._write(name, new_members(model[name], stored, name), gen, batch_id, attempt)["rows"]
            written = self.spark.read.parquet(self._path(name, gen, batch_id, attempt))
            merged = written if stored is None else \
                stored.drop("generation", "batch_key").unionByName(written)
            return rows, merged

        dims = run_all({n: (lambda n=n: load_dimension(n)) for n in DIMENSION_ORDER if n in model})
        for name in DIMENSION_ORDER:
            if name in dims:
                added[name], stored_dims[name] = dims[name]

        last_keys = {} if full_refresh else self._last_keys()

        def load_fact(name):
            fact = resolve_against_stored(name, model[name], model, stored_dims) \
                if stored_batches else model[name]
            natural = tuple((fact_keys or {}).get(name, CONTRACT[name].natural_key))
            months, rejected[name] = model[name].agg(
                F.collect_set(month()) if name in DATED else F.lit(None), F.count_if(~has_key(natural))).first()
            staged = fact.where(has_key(natural)).dropDuplicates(list(natural))
            stored = None
            if stored_batches and name in (revise or {}):
                scope, every = revise[name], self.read(name, stored_batches, gen)
                if every is not None:
                    staged, removed = revisions(staged, every.join(scope, scope.columns, "left_semi"), name)
                    self._write(f"{name}_removed", removed, gen, batch_id, attempt)
            elif stored_batches:
                stored = self.read(name, stored_batches, gen, months)
            last = last_keys.get(name, 0)
            found = self._write(name, new_fact_rows(staged, stored, name, natural, last), gen, batch_id, attempt)
            last_keys[name] = found["last_key"] or last
            return found["rows"]

        facts = [n for n in FACT_ORDER if n in model]
        if stop_after is not None:
            for name in facts:
                added[name] = load_fact(name)
                if stop_after == name:
                    return LoadResult(batch_id, added, rejected)
        else:
            added.update(run_all({n: (lambda n=n: load_fact(n)) for n in facts}))
        row = self.spark.createDataFrame(
            [(batch_id, as_of, window_label, loaded_at or dt.datetime.now(dt.timezone.utc),
              stream_batch_id, attempt, last_keys)], BATCH_SCHEMA)
        self._write("dim_batch", row, gen, batch_id)
        added = {"dim_batch": 1, **added}
        return LoadResult(batch_id, added, rejected)


def _null_safe_anti(staged: DataFrame, stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    cond = [staged[k].eqNullSafe(stored[k]) for k in keys]
    return staged.join(stored.select(*keys), cond, "left_anti")


def new_members(staged: DataFrame, stored: DataFrame | None, name: str) -> DataFrame:
    """Members of ``staged`` whose natural key is not stored, keyed after the
    stored maximum in natural-key order; the Unknown member keeps -1."""
    c = CONTRACT[name]
    cols = list(c.columns)
    staged = staged.select(*cols)
    if stored is None:
        return staged
    stored = stored.select(*cols)
    pk = c.primary_key
    unknown = staged.where(F.col(pk) == UNKNOWN_KEY).join(
        stored.where(F.col(pk) == UNKNOWN_KEY).select(pk), pk, "left_anti")
    members = _null_safe_anti(staged.where(F.col(pk) != UNKNOWN_KEY),
                              stored.where(F.col(pk) != UNKNOWN_KEY), c.natural_key)
    if pk in c.natural_key:
        return unknown.unionByName(members)
    top = stored.where(F.col(pk) != UNKNOWN_KEY).agg(
        F.coalesce(F.max(pk), F.lit(0)).alias("m")).first()["m"]
    keyed = assign_keys(members.drop(pk), list(c.natural_key), pk, start=int(top) + 1)
    return unknown.unionByName(keyed.select(*cols))


def key_mapping(gold_dim: DataFrame, stored_dim: DataFrame, name: str) -> DataFrame:
    """Gold surrogate key to stored surrogate key, matched on the natural key."""
    c = CONTRACT[name]
    g = gold_dim.select(F.col(c.primary_key).alias("_gold"), *c.natural_key)
    s = stored_dim.select(F.col(c.primary_key).alias("_stored"), *c.natural_key)
    cond = [g[k].eqNullSafe(s[k]) for k in c.natural_key]
    return g.join(s, cond).select("_gold", "_stored")


def resolve_against_stored(fact_name: str, fact: DataFrame, model: dict,
                           stored_dims: dict) -> DataFrame:
    """Re-point a fact's keys at the stored dimension members.

    On a first load, or whenever the stored keys equal the model's, this is a
    no-op: a mapping whose keys all agree is detected on the (dimension-sized)
    mapping and skipped.
    """
    for f, col, dim in FOREIGN_KEYS:
        if f != fact_name or dim not in stored_dims or dim not in model:
            continue
        mapping = key_mapping(model[dim], stored_dims[dim], dim)
        if mapping.where(F.col("_gold") != F.col("_stored")).limit(1).count() == 0:
            continue
        fact = fact.join(mapping, fact[col] == mapping["_gold"], "left") \
            .withColumn(col, F.coalesce("_stored", F.lit(UNKNOWN_KEY)).cast("bigint")) \
            .drop("_gold", "_stored")
    return fact


def month() -> Column:
    """Year and month of a fact row as one number; -1 has one of its own."""
    return F.expr("date_key div 100").alias("month")


def has_key(natural: tuple[str, ...]) -> Column:
    """Whether no part of a row's natural key is NULL or blank."""
    return functools.reduce(Column.__and__, [F.coalesce(F.trim(F.col(k).cast("string")) != "", F.lit(False)) for k in natural])


def new_fact_rows(staged: DataFrame, stored: DataFrame | None, name: str, natural: tuple[str, ...], last: int) -> DataFrame:
    """Staged rows whose natural key is not stored, with distinct keys above ``last``.

    Keys are given while the rows are written, so they have gaps.
    """
    pk = CONTRACT[name].primary_key
    if stored is not None:
        staged = staged.join(stored.select(*natural), list(natural), "left_anti")
    if name in DATED:  # few files a month, and a large month in several
        staged = staged.withColumn("month", month()).hint("rebalance", "month")
    dated = ["month"] if name in DATED else []
    return staged.withColumn(pk, F.monotonically_increasing_id() + F.lit(last + 1)).select(*CONTRACT[name].columns, *dated)


def revisions(staged: DataFrame, stored: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows that are new or differ from the stored one, and the keys of stored rows that no longer hold."""
    keys = list(CONTRACT[name].natural_key)
    values = F.struct(*[c for c in CONTRACT[name].columns if c != CONTRACT[name].primary_key and c not in keys])
    met = staged.select(*keys, values.alias("new")).join(stored.select(*keys, values.alias("old")), keys, "full")
    changed = write_layer(met.where(~F.col("new").eqNullSafe(F.col("old"))),
                          f"{new_workspace(staged.sparkSession, 'revisions')}/changed")
    return changed.where("new is not null").select(*keys, "new.*"), changed.where("old is not null").select(*keys)
