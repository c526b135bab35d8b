"""Landing, bronze and file sink jobs over the inbox listing and tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.jobs.common import rows_table, source
from lakewright.session import new_workspace
from lakewright.sources import files as FS
from lakewright.sources import landing as L
from lakewright.sources.tables import read_layer, write_layer

RUN_ID = "run-20240701"
INGESTED_AT = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
STAMP = "202407010600"
CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.latest_snapshot(source(spark, source_dir, "landed_files"))


def landing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.landing_manifest(source(spark, source_dir, "landed_files"), RUN_ID, INGESTED_AT)


def land_inbox(spark: SparkSession, source_dir: str, inbox: str | None = None) -> DataFrame:
    """Copy the files to land into the pool, then write the manifest table.

    ``inbox`` is the folder that the listed paths are relative to. Without it the
    files are out of reach, and only the manifest is written.
    """
    manifest = L.landing_manifest(source(spark, source_dir, "landed_files"), RUN_ID, INGESTED_AT)
    lake = new_workspace(spark, "landing")
    if inbox:
        L.copy_files(manifest.where("status = 'copied'"), inbox, lake)
    stored = write_layer(manifest, f"{lake}/pool/_manifest")
    return stored.select("file_name", "source_type", "source_path", "destination_path", "status")


def manifest_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge a second run's manifest into the first's, last entry winning."""
    listing = source(spark, source_dir, "landed_files")
    first = L.landing_manifest(listing.where(F.col("modified_at") < F.lit(CUTOFF)), "r1",
                               INGESTED_AT)
    landed = first.where(F.col("status") == "copied").select("file_name")
    second = L.landing_manifest(listing, "r2", INGESTED_AT, landed=landed)
    merged = L.manifest_latest(first, second, ["r1", "r2"])
    stored = write_layer(merged, f"{new_workspace(spark, 'landing')}/pool/_manifest")
    return stored.select("file_name", "run_id", "status", "source_path")


def bronze_ingest(spark: SparkSession, source_dir: str, pool: str | None = None) -> DataFrame:
    """Route the listed files to bronze, and copy them there from the folder ``pool``.

    Without ``pool``, which the listed paths are relative to, only the routes are returned.
    """
    routes = L.bronze_route(source(spark, source_dir, "landed_files"))
    if pool:
        L.write_bronze(routes, pool, f"{new_workspace(spark, 'landing')}/bronze")
    return routes


def stale_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files new or changed since a run recorded before 2023; documents whose
    path ends in '0.pdf' stand for files rewritten since (one byte larger)."""
    listing = source(spark, source_dir, "landed_files")
    recorded = listing.where(F.col("modified_at") < F.lit(CUTOFF))
    current = listing.withColumn(
        "size_bytes", F.when(F.col("path").endswith("0.pdf"), F.col("size_bytes") + 1)
        .otherwise(F.col("size_bytes")))
    return L.stale_inputs(current, recorded)


ROUNDTRIP_TABLES = ["order_headers", "order_lines", "shoppers", "invoice_pages",
                    "social_posts", "landed_files"]


def layer_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = new_workspace(spark, "layers")
    rows = []
    for name in ROUNDTRIP_TABLES:
        write_layer(source(spark, source_dir, name), f"{ws}/bronze/{name}")
        rows.append((name, read_layer(spark, f"{ws}/bronze/{name}").count()))
    return rows_table(spark, rows, "table_name string, rows bigint")


def csv_snapshot_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = new_workspace(spark, "snapshots")
    rows = [FS.csv_snapshot_sink(source(spark, source_dir, t), f"{ws}/oltp", t, STAMP)
            for t in ["order_headers", "order_lines", "shoppers"]]
    return rows_table(spark, rows, "file_name string, rows bigint")


def channel_split_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online and offline snapshots of the order headers and their lines."""
    from lakewright.plans.sales import channel_of
    headers = source(spark, source_dir, "order_headers")
    if "onlineorderflag" not in headers.columns:
        raise ValueError("order headers have no onlineorderflag column")
    lines = source(spark, source_dir, "order_lines")
    ws = new_workspace(spark, "split")
    side = headers.withColumn("_channel", channel_of(F.col("onlineorderflag")))
    rows = []
    for channel in ["online", "offline"]:
        h = side.where(F.col("_channel") == channel).drop("_channel")
        ids = h.select("salesorderid").distinct()
        ln = lines.join(ids, "salesorderid", "left_semi")
        _, nh = FS.csv_snapshot_sink(h, f"{ws}/oltp", f"order_headers_{channel}", STAMP)
        _, nl = FS.csv_snapshot_sink(ln, f"{ws}/oltp", f"order_lines_{channel}", STAMP)
        rows += [("order_headers", channel, nh), ("order_lines", channel, nl)]
    return rows_table(spark, rows, "table_name string, channel string, rows bigint")


def json_daily_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = new_workspace(spark, "posts")
    return FS.json_daily_sink(source(spark, source_dir, "social_posts"), f"{ws}/social_media")


# Reference SQL (DuckDB dialect) over the inbox listing as a view.

LATEST_SNAPSHOT_SQL = r"""
WITH f AS (
  SELECT path, modified_at,
         regexp_extract(path, '([^/]*)$', 1) AS file_name,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM landed_files
), s AS (
  SELECT *, regexp_extract(file_name, '^(.+)_([0-9]{12})\.([^.]+)$', 1) AS table_name
  FROM f
  WHERE regexp_full_match(file_name, '(.+)_([0-9]{12})\.([^.]+)')
    AND lower(regexp_extract(file_name, '\.([^./]*)$', 1)) = 'csv'
)
SELECT folder, table_name, max(file_name) AS file_name,
       arg_max(path, file_name) AS path, arg_max(modified_at, file_name) AS modified_at
FROM s
GROUP BY folder, table_name
"""

BRONZE_INGEST_SQL = r"""
WITH f AS (
  SELECT path, size_bytes, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM landed_files
), r AS (
  SELECT *, lower(regexp_extract(file_name, '\.([^./]*)$', 1)) AS format,
         regexp_replace(file_name, '\.[^.]*$', '') AS stem
  FROM f
), n AS (
  SELECT *, CASE WHEN format = 'csv' THEN regexp_replace(stem, '_[0-9]{12}$', '') ELSE stem END
            || '.' || format AS bronze_name
  FROM r
  WHERE format IN ('csv', 'pdf', 'json') AND NOT starts_with(file_name, '_')
)
SELECT format, bronze_name, max(path) AS source_path, arg_max(size_bytes, path) AS size_bytes
FROM n
GROUP BY format, bronze_name
"""

STALE_INPUTS_SQL = r"""
WITH cur AS (
  SELECT path, modified_at,
         CASE WHEN ends_with(path, '0.pdf') THEN size_bytes + 1 ELSE size_bytes END AS size_bytes
  FROM landed_files
), rec AS (
  SELECT path, modified_at, size_bytes FROM landed_files
  WHERE modified_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
)
SELECT * FROM cur
WHERE NOT EXISTS (SELECT 1 FROM rec WHERE rec.path = cur.path
                  AND rec.modified_at = cur.modified_at AND rec.size_bytes = cur.size_bytes)
"""

LANDING_MANIFEST_SQL = r"""
WITH f AS (
  SELECT path, size_bytes, regexp_extract(path, '([^/]*)$', 1) AS file_name,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM landed_files
), g AS (
  SELECT *, lower(regexp_extract(file_name, '\.([^./]*)$', 1)) AS file_format FROM f
  WHERE NOT starts_with(file_name, '_')
), snaps AS (
  SELECT *, regexp_extract(file_name, '^(.+)_([0-9]{12})\.([^.]+)$', 1) AS table_name FROM g
  WHERE regexp_full_match(file_name, '(.+)_([0-9]{12})\.([^.]+)') AND file_format = 'csv'
), latest AS (
  SELECT arg_max(path, file_name) AS path FROM snaps GROUP BY folder, table_name
), cands AS (
  SELECT s.path, s.size_bytes, s.file_name, s.file_format, s.table_name FROM snaps s
  JOIN latest USING (path)
  UNION ALL
  SELECT path, size_bytes, file_name, file_format, regexp_replace(file_name, '\.[^.]*$', '')
  FROM g WHERE file_format IN ('json', 'pdf')
), firsts AS (SELECT file_name, min(path) AS first_path FROM cands GROUP BY file_name)
SELECT 'run-20240701' AS run_id, TIMESTAMPTZ '2024-07-01 06:00:00+00' AS ingested_at,
       regexp_extract(c.path, '/(oltp|social_media|document)/', 1) AS source_type,
       c.table_name, c.file_name, c.file_format, c.path AS source_path,
       'pool/' || regexp_extract(c.path, '/(oltp|social_media|document)/', 1) || '/' || c.file_name
         AS destination_path,
       c.size_bytes AS file_size_bytes,
       CASE WHEN c.path = f.first_path THEN 'copied' ELSE 'skipped' END AS status
FROM cands c JOIN firsts f USING (file_name)
"""

LAND_INBOX_SQL = ("SELECT file_name, source_type, source_path, destination_path, status FROM ("
                  + LANDING_MANIFEST_SQL + ")")

LAYER_ROUNDTRIP_SQL = r"""
SELECT 'order_headers' AS table_name, count(*) AS rows FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'invoice_pages', count(*) FROM invoice_pages
UNION ALL SELECT 'social_posts', count(*) FROM social_posts
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
"""

CSV_SNAPSHOT_SINK_SQL = r"""
SELECT 'order_headers_202407010600.csv' AS file_name, count(*) AS rows FROM order_headers
UNION ALL SELECT 'order_lines_202407010600.csv', count(*) FROM order_lines
UNION ALL SELECT 'shoppers_202407010600.csv', count(*) FROM shoppers
"""

CHANNEL_SPLIT_EXTRACT_SQL = r"""
WITH h AS (
  SELECT *, CASE lower(regexp_replace(onlineorderflag, '^\s+|\s+$', '', 'g'))
                 WHEN 'true' THEN 'online' WHEN 'false' THEN 'offline' END AS channel
  FROM order_headers
)
SELECT 'order_headers' AS table_name, channel, count(*) AS rows FROM h
WHERE channel IS NOT NULL GROUP BY channel
UNION ALL
SELECT 'order_lines', s.channel, count(*) FROM order_lines l
JOIN (SELECT DISTINCT salesorderid, channel FROM h WHERE channel IS NOT NULL) s USING (salesorderid)
GROUP BY s.channel
"""

JSON_DAILY_SINK_SQL = r"""
SELECT 'tweets_' || substr(created_at, 1, 10) || '.json' AS file_name, count(*) AS rows,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM social_posts
WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
  AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL
GROUP BY 1
"""

MANIFEST_LATEST_SQL = (
    "WITH r1 AS (" + LANDING_MANIFEST_SQL.replace(
        "FROM landed_files",
        "FROM (SELECT * FROM landed_files WHERE modified_at < TIMESTAMPTZ '2023-01-01 00:00:00+00')")
    + "),\nr2 AS (" + LANDING_MANIFEST_SQL + r"""),
copied AS (SELECT DISTINCT file_name FROM r1 WHERE status = 'copied'),
merged AS (
  SELECT 0 AS run, file_name, 'r1' AS run_id, status, source_path FROM r1
  UNION ALL
  SELECT 1, r2.file_name, 'r2',
         CASE WHEN r2.status = 'copied' AND copied.file_name IS NULL THEN 'copied' ELSE 'skipped' END,
         r2.source_path
  FROM r2 LEFT JOIN copied USING (file_name)
)
SELECT DISTINCT ON (file_name) file_name, run_id, status, source_path
FROM merged ORDER BY file_name, run DESC, source_path DESC
""")
