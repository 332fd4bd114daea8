"""Shape of the ingest plan: where Python runs, what is filtered before it."""

import os

from postingflow import queries as Q
from postingflow.plans import ingest as I
from postingflow.sources import tables as T
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_plan_shape(spark):
    root = os.path.join(data_dir(), "sf0.001")
    tables = T.load_all(spark, root, Q.INGEST_TABLES)
    res = I.plan_ingest(tables, "2016-01-01 00:00:00")
    for df in (res.job, res.new_links, res.rejects):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        # Cards, run totals and detail fields were parsed once into staged
        # rows, so everything downstream runs on the JVM.
        assert text.count("MapInArrow") == 0


def test_detail_parse_sees_only_cards_past_the_known_id_filter(spark):
    root = os.path.join(data_dir(), "sf0.001")
    tables = T.load_all(spark, root, Q.INGEST_TABLES)
    res = I.plan_ingest(tables, "2016-01-01 00:00:00", stage_parsed=False)
    text = plan_text(res.extra["fields"])
    assert "CartesianProduct" not in text
    # The detail parse is fed by a semi join with the URLs of cards that
    # passed the anti join against stored ids.
    assert "LeftSemi" in text and "LeftAnti" in text


def test_scan_prunes_columns_and_pushes_filters(spark):
    root = os.path.join(data_dir(), "sf0.001")
    text = plan_text(Q.jobs_by_industry(spark, root))
    assert "PushedFilters: [IsNotNull(dimension), IsNotNull(label_id), EqualTo(dimension,industry), EqualTo(label_id,1)" in text
    assert "ReadSchema: struct<job_id:string,url:string>" in text


def test_wanted_urls_narrowing_is_the_same_above_the_broadcast_bound(spark, tables_root):
    from postingflow.operators import frontier as FR
    from tests.compare import normalized, spark_rows

    pages = T.load(spark, tables_root, "detail_pages")
    cards = T.load(spark, tables_root, "listing_pages").select("url")
    wanted = pages.select("url").distinct().where("url < 'https://jobs.example.com/job/5'").unionByName(cards)
    small = FR.for_wanted_urls(pages, wanted, T.detail_page_scan)
    large = FR.for_wanted_urls(pages, wanted, T.detail_page_scan, max_urls=0)
    assert "BroadcastHashJoin" in plan_text(small)
    assert normalized(spark_rows(small)) == normalized(spark_rows(large))
    assert small.count() > 0
