"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

from lotwise.plans import catalog, extract, market


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in [
        market.market_segment_report_at(spark, sf001),
        market.listing_top_words_at(spark, sf001),
        catalog.model_price_stats_at(spark, sf001),
        extract.model_top_words_at(spark, sf001),
    ]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_words_use_a_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(market.segment_top_words_at(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(catalog.model_price_stats_at(spark, sf001))
    assert "ReadSchema: struct<make_name:string,model_name:string,price:double,year:int>" in text
    stats = plan(market.city_band_counts_at(spark, sf001))
    assert "description" not in stats.split("ReadSchema:")[1].split("\n")[0]


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    text = plan(market.segment_term_counts_at(spark, sf001))
    assert "partial_count" in text


def test_row_filters_reach_the_scan(spark, sf001):
    text = plan(market.market_segment_report_at(spark, sf001))
    assert "PushedFilters: [IsNotNull(price)]" in text
    lines = plan(catalog.model_stats_csv_lines_at(spark, sf001))
    assert "IsNotNull(make_name)" in lines and "IsNotNull(price)" in lines
