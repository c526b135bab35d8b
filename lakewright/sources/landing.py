"""Landing inbox and bronze routing over a file listing.

A listing is a DataFrame of ``(path, size_bytes, modified_at)``, as produced
by ``list_files`` (a ``binaryFile`` scan without content) or kept as a table.
Every decision here is a DataFrame operation over the listing, so an inbox
of millions of files is planned in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.sources.files import open_store, qualified

SNAPSHOT = r"^(.+)_([0-9]{12})\.([^.]+)$"
SOURCE_TYPES = ("oltp", "social_media", "document")


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List files under ``root`` recursively without reading their bytes.

    A file that Spark wrote as a folder of parts, such as ``t_202401010000.csv``,
    is one row with the size of all its parts.
    """
    whole = F.regexp_replace("path", r"(\.[^/.]+)/part-[^/]*$", "$1")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(root)
            .groupBy(whole.alias("path")).agg(F.sum("length").alias("size_bytes"),
                                              F.max("modificationTime").alias("modified_at")))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def extension(name: Column) -> Column:
    """Lower-cased extension without the dot ('' when none)."""
    return F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))


def is_snapshot(name: Column) -> Column:
    return name.rlike(SNAPSHOT) & (extension(name) == "csv")


def latest_snapshot(listing: DataFrame) -> DataFrame:
    """Per folder and table, the CSV snapshot whose file name sorts last."""
    f = listing.select("path", "modified_at", file_name(F.col("path")).alias("file_name"),
                       folder(F.col("path")).alias("folder"))
    snaps = f.where(is_snapshot(F.col("file_name"))) \
        .withColumn("table_name", F.regexp_extract("file_name", SNAPSHOT, 1))
    best = snaps.groupBy("folder", "table_name").agg(
        F.max(F.struct("file_name", "path", "modified_at")).alias("_b"))
    return best.select("folder", "table_name", F.col("_b.file_name").alias("file_name"),
                       F.col("_b.path").alias("path"), F.col("_b.modified_at").alias("modified_at"))


def source_type(path: Column) -> Column:
    """The folder under the site: oltp, social_media or document."""
    return F.regexp_extract(path, r"/(oltp|social_media|document)/", 1)


def landing_candidates(listing: DataFrame) -> DataFrame:
    """Files to land: latest snapshot per folder and table, every post file
    and every document; names starting with '_' and other formats excluded."""
    f = listing.select("path", "size_bytes", "modified_at",
                       file_name(F.col("path")).alias("file_name"))
    f = f.withColumn("file_format", extension(F.col("file_name"))) \
        .where(~F.col("file_name").startswith("_"))
    latest = latest_snapshot(listing).select(F.col("path").alias("_lp"),
                                             F.col("table_name").alias("_t"))
    snaps = f.join(latest, f["path"] == F.col("_lp")).drop("_lp") \
        .withColumnRenamed("_t", "table_name")
    others = f.where(F.col("file_format").isin("json", "pdf")).withColumn(
        "table_name", F.regexp_replace("file_name", r"\.[^.]*$", ""))
    return snaps.unionByName(others)


def landing_manifest(listing: DataFrame, run_id: str, ingested_at: dt.datetime,
                     landed: DataFrame | None = None, pool: str = "pool") -> DataFrame:
    """One lineage row per candidate file.

    In path order the first candidate with a file name is ``copied``; later
    ones, and any whose name is already in ``landed`` (file names already in
    the pool), are ``skipped``.
    """
    c = landing_candidates(listing).withColumn("source_type", source_type(F.col("path")))
    firsts = c.groupBy(F.col("file_name").alias("_fn")).agg(F.min("path").alias("_fp"))
    c = c.join(firsts, (c["file_name"] == F.col("_fn")) & (c["path"] == F.col("_fp")), "left") \
        .withColumn("_first", F.col("_fp").isNotNull()).drop("_fn", "_fp")
    if landed is not None:
        names = landed.select(F.col("file_name").alias("_landed")).distinct()
        c = c.join(names, c["file_name"] == F.col("_landed"), "left")
        already = F.col("_landed").isNotNull()
    else:
        already = F.lit(False)
    status = F.when(F.col("_first") & ~already, "copied").otherwise("skipped")
    return c.select(
        F.lit(run_id).alias("run_id"), F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        "source_type", "table_name", "file_name", "file_format",
        F.col("path").alias("source_path"),
        F.concat(F.lit(pool + "/"), F.col("source_type"), F.lit("/"), F.col("file_name"))
        .alias("destination_path"),
        F.col("size_bytes").alias("file_size_bytes"), status.alias("status"))


def manifest_latest(stored: DataFrame, run: DataFrame, run_order: list[str]) -> DataFrame:
    """Merge a run's entries into the stored manifest, keeping per file name
    the entry of the latest run, and within a run the last source path."""
    both = stored.unionByName(run)
    order = F.create_map(*[x for i, r in enumerate(run_order) for x in (F.lit(r), F.lit(i))])
    both = both.withColumn("_run", F.coalesce(F.element_at(order, F.col("run_id")), F.lit(-1)))
    best = both.groupBy("file_name").agg(
        F.max(F.struct("_run", "source_path", *[c for c in both.columns
                                                 if c not in ("_run", "source_path", "file_name")]))
        .alias("_e"))
    cols = [c for c in stored.columns if c != "file_name"]
    return best.select("file_name", *[F.col(f"_e.{c}").alias(c) for c in cols])


def bronze_route(listing: DataFrame) -> DataFrame:
    """Route pool files by extension to ``bronze/<format>/<bronze_name>``.

    CSV names lose a trailing ``_`` plus 12 digits; extensions are
    lower-cased. When several files share a name, the last path wins.
    """
    f = listing.select("path", "size_bytes", file_name(F.col("path")).alias("file_name"))
    f = f.withColumn("format", extension(F.col("file_name"))) \
        .where(F.col("format").isin("csv", "pdf", "json") & ~F.col("file_name").startswith("_"))
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    csv_stem = F.regexp_replace(stem, r"_[0-9]{12}$", "")
    name = F.concat(F.when(F.col("format") == "csv", csv_stem).otherwise(stem), F.lit("."),
                    F.col("format"))
    f = f.withColumn("bronze_name", name)
    best = f.groupBy("format", "bronze_name").agg(F.max(F.struct("path", "size_bytes")).alias("_w"))
    return best.select("format", "bronze_name", F.col("_w.path").alias("source_path"),
                       F.col("_w.size_bytes").alias("size_bytes"))


def stale_inputs(current: DataFrame, recorded: DataFrame) -> DataFrame:
    """Current files with no recorded row equal on path, time and size."""
    keys = ["path", "modified_at", "size_bytes"]
    return current.join(recorded.select(*keys), keys, "left_anti").select(*keys)


def copy_files(plan: DataFrame, source_root: str, target_root: str) -> int:
    """Copy the planned files (``source_path`` -> ``destination_path``,
    relative to the two roots) on the executors; returns the count copied.

    Only planned files are opened, and their bytes pass in chunks from store to
    store. A file written as a folder of parts is copied with its parts.
    """
    spark = plan.sparkSession
    source, target = (qualified(spark, root.rstrip("/")) for root in (source_root, target_root))

    def copy(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        (read, read_root), (write, write_root) = open_store(source), open_store(target)
        for rows in batches:
            for source_path, destination in zip(rows["source_path"], rows["destination_path"]):
                here, there = f"{read_root}/{source_path}", f"{write_root}/{destination}"
                in_parts = read.get_file_info(here).type == pafs.FileType.Directory
                write.create_dir(there if in_parts else there.rsplit("/", 1)[0], recursive=True)
                pafs.copy_files(here, there, source_filesystem=read, destination_filesystem=write)
            yield pd.DataFrame({"copied": [len(rows)]})

    # Dealt by path, so that a plan of one small task does not copy alone.
    todo = plan.select("source_path", "destination_path").repartition(F.col("source_path"))
    return int(todo.mapInPandas(copy, "copied long").agg(F.coalesce(F.sum("copied"), F.lit(0))).first()[0])


def write_bronze(routes: DataFrame, pool: str, bronze: str) -> int:
    """Copy routed pool files to ``<bronze>/<format>/<bronze_name>``; returns their count."""
    return copy_files(routes.select("source_path", F.concat_ws("/", "format", "bronze_name").alias("destination_path")),
                      pool, bronze)
