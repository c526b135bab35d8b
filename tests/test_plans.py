"""Plan shape of the main jobs: no cartesian products or nested-loop joins,
no Python evaluation, and scans that read only the columns they need."""

import pytest

from lakewright.jobs import conforming, gold, reports, silver

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [silver.online_sales, silver.offline_sales, silver.invoice_lines,
                                 silver.social_silver, gold.fact_sales, gold.fact_sentiment,
                                 reports.revenue_x_sentiment, reports.inventory_turnover,
                                 conforming.channel_children, gold.fk_orphans],
                         ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, sf001, job, capsys):
    text = plan_text(job(spark, sf001), capsys)
    for word in FORBIDDEN:
        assert word not in text, f"{job.__name__} plan has {word}"


def test_order_line_scan_is_pruned(spark, sf001, capsys):
    text = plan_text(silver.online_sales(spark, sf001), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "salesorderdetailid" in line]
    assert schemas and all("carriertrackingnumber" not in s and "modifieddate" not in s
                           for s in schemas)


def test_rows_of_a_page_are_cut_out_once(spark, sf001, capsys):
    text = plan_text(silver.offline_sales(spark, sf001), capsys)
    for line in text.splitlines():
        assert line.count("Product No") <= 1
    assert "size(filter(" not in text
