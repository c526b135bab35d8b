"""Jobs compared with their reference SQL, over the sf0.01 tables and over odd rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakewright.jobs import comparisons, conforming, gold, landing, loading, reports, silver
from tests.compare import assert_same, duck

CASES = [
    (comparisons.product_scorecard, comparisons.PRODUCT_SCORECARD_SQL),
    (comparisons.sales_reconciliation, comparisons.SALES_RECONCILIATION_SQL),
    (conforming.parse_flag, conforming.PARSE_FLAG_SQL),
    (conforming.coerce_numeric, conforming.COERCE_NUMERIC_SQL),
    (conforming.coerce_timestamp, conforming.COERCE_TIMESTAMP_SQL),
    (conforming.line_total, conforming.LINE_TOTAL_SQL),
    (conforming.channel_split, conforming.CHANNEL_SPLIT_SQL),
    (conforming.channel_children, conforming.CHANNEL_CHILDREN_SQL),
    (conforming.assign_keys, conforming.ASSIGN_KEYS_SQL),
    (conforming.dedup_first, conforming.DEDUP_FIRST_SQL),
    (conforming.sellable_products, conforming.SELLABLE_PRODUCTS_SQL),
    (conforming.product_hierarchy, conforming.PRODUCT_HIERARCHY_SQL),
    (conforming.customer_label, conforming.CUSTOMER_LABEL_SQL),
    (landing.latest_snapshot, landing.LATEST_SNAPSHOT_SQL),
    (landing.bronze_ingest, landing.BRONZE_INGEST_SQL),
    (landing.stale_inputs, landing.STALE_INPUTS_SQL),
    (silver.sentiment_distribution, silver.SENTIMENT_DISTRIBUTION_SQL),
    (silver.normalize_labels, silver.NORMALIZE_LABELS_SQL),
    (silver.invoice_headers, silver.INVOICE_HEADERS_SQL),
    (silver.invoice_lines, silver.INVOICE_LINES_SQL),
    (silver.online_sales, silver.ONLINE_SALES_SQL),
    (silver.offline_sales, silver.OFFLINE_SALES_SQL),
    (silver.sales_profile, silver.SALES_PROFILE_SQL),
    (silver.date_bounds, silver.DATE_BOUNDS_SQL),
    (reports.revenue_by_channel, reports.REVENUE_BY_CHANNEL_SQL),
    (reports.revenue_by_product, reports.REVENUE_BY_PRODUCT_SQL),
    (reports.revenue_by_territory, reports.REVENUE_BY_TERRITORY_SQL),
    (reports.revenue_by_month, reports.REVENUE_BY_MONTH_SQL),
    (reports.product_margin, reports.PRODUCT_MARGIN_SQL),
    (reports.revenue_x_sentiment, reports.REVENUE_X_SENTIMENT_SQL),
    (reports.aspect_pain_points, reports.ASPECT_PAIN_POINTS_SQL),
    (reports.stock_by_location, reports.STOCK_BY_LOCATION_SQL),
    (gold.dim_customer, gold.DIM_CUSTOMER_SQL),
    (gold.dim_territory, gold.DIM_TERRITORY_SQL),
    (gold.dim_location, gold.DIM_LOCATION_SQL),
    (gold.dim_date, gold.DIM_DATE_SQL),
    (gold.dim_product, gold.DIM_PRODUCT_SQL),
    (gold.dim_source, gold.DIM_SOURCE_SQL),
    (gold.dim_author, gold.DIM_AUTHOR_SQL),
    (gold.dim_tweet_context, gold.DIM_TWEET_CONTEXT_SQL),
    (gold.context_lookup, gold.CONTEXT_LOOKUP_SQL),
    (gold.name_bridge, gold.NAME_BRIDGE_SQL),
    (gold.checked_date_key, gold.CHECKED_DATE_KEY_SQL),
    (gold.fact_inventory, gold.FACT_INVENTORY_SQL),
    (conforming.surrogate_lookup, gold.SURROGATE_LOOKUP_SQL),
    (gold.territory_via_customer, gold.TERRITORY_VIA_CUSTOMER_SQL),
    (silver.inventory_silver, gold.INVENTORY_SILVER_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
    (silver.clean_text, silver.CLEAN_TEXT_SQL),
    (conforming.conform_tables, conforming.CONFORM_TABLES_SQL),
    (conforming.lenient_parse, conforming.LENIENT_PARSE_SQL),
    (landing.landing_manifest, landing.LANDING_MANIFEST_SQL),
    (landing.land_inbox, landing.LAND_INBOX_SQL),
    (landing.layer_roundtrip, landing.LAYER_ROUNDTRIP_SQL),
    (landing.csv_snapshot_sink, landing.CSV_SNAPSHOT_SINK_SQL),
    (landing.channel_split_extract, landing.CHANNEL_SPLIT_EXTRACT_SQL),
    (landing.json_daily_sink, landing.JSON_DAILY_SINK_SQL),
    (silver.alias_coalesce, silver.ALIAS_COALESCE_SQL),
    (silver.invoice_parse_report, silver.INVOICE_PARSE_REPORT_SQL),
    (silver.product_lookup, silver.PRODUCT_LOOKUP_SQL),
    (silver.window_filter, silver.WINDOW_FILTER_SQL),
    (loading.two_window_load, loading.TWO_WINDOW_LOAD_SQL),
    (loading.load_retry, loading.LOAD_RETRY_SQL),
    (loading.batch_over_batch, loading.BATCH_OVER_BATCH_SQL),
    (gold.gold_build, loading.GOLD_BUILD_SQL),
    (loading.warehouse_load, loading.WAREHOUSE_LOAD_SQL),
    (loading.batch_counts, loading.BATCH_COUNTS_SQL),
    (gold.unknown_key_audit, gold.UNKNOWN_KEY_AUDIT_SQL),
    (gold.fk_orphans, gold.FK_ORPHANS_SQL),
    (silver.sales_silver, silver.SALES_SILVER_SQL),
    (silver.invoice_silver, silver.INVOICE_SILVER_SQL),
    (silver.flatten_posts, silver.FLATTEN_POSTS_SQL),
    (silver.social_silver, silver.SOCIAL_SILVER_SQL),
    (loading.post_load_report, reports.POST_LOAD_REPORT_SQL),
    (reports.inventory_turnover, reports.INVENTORY_TURNOVER_SQL),
    (reports.category_quadrants, reports.CATEGORY_QUADRANTS_SQL),
    (loading.upsert_dim, loading.UPSERT_DIM_SQL),
    (loading.inventory_snapshots, loading.INVENTORY_SNAPSHOTS_SQL),
    (silver.resolve_window, silver.RESOLVE_WINDOW_SQL),
    (landing.manifest_latest, landing.MANIFEST_LATEST_SQL),
    (gold.model_publish, loading.MODEL_PUBLISH_SQL),
    (gold.lakehouse_build, loading.LAKEHOUSE_BUILD_SQL),
    (gold.contract_violations, loading.CONTRACT_VIOLATIONS_SQL),
    (gold.fact_sentiment, gold.FACT_SENTIMENT_SQL),
]


@pytest.fixture(scope="module")
def comparisons_run(request, spark, sf001, odd):
    """The selected comparisons, four at a time, since most of a small job's time is waiting."""
    folders = {"sf0.01": sf001, "odd": odd}

    def compare(job, sql, tables):
        assert_same(job(spark, folders[tables]), duck(folders[tables]), sql)

    with ThreadPoolExecutor(4) as pool:
        selected = [item.callspec.params for item in request.session.items
                    if item.path == request.path and hasattr(item, "callspec")]
        yield {(p["job"], p["tables"]): pool.submit(compare, p["job"], p["sql"], p["tables"]) for p in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(comparisons_run, job, sql, tables):
    comparisons_run[job, tables].result()


def test_upserted_facts_are_numbered_above_the_first_batch(spark, sf001):
    added = loading.upsert_fact(spark, sf001)
    tables = duck(sf001)
    assert_same(added.drop("sales_key"), tables, loading.UPSERT_FACT_SQL)
    stored = loading.UPSERT_FACT_SQL.replace("date_key > 20221231", "date_key <= 20221231")
    before = tables.sql(f"SELECT count(*) FROM ({stored})").fetchall()[0][0]
    keys = [r.sales_key for r in added.select("sales_key").collect()]
    assert len(set(keys)) == len(keys) and min(keys) > before
