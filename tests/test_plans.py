"""Physical plans: work stays in the JVM, filters and projections reach the scan."""

from fxseries import jobs
from fxseries.operators.wide import pair_daily_change
from fxseries.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_run_without_python(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for job in (jobs.current_rates, jobs.weekly_comparison, jobs.wide_daily_change, jobs.wide_weekly_comparison,
                jobs.payload_rates, jobs.request_dates, jobs.fetch_results, jobs.source_freshness):
        text = plan(job(spark, tables))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_single_pair_reads_only_its_columns(spark, data_root):
    df = pair_daily_change(read_table(spark, f"{data_root}/sf0.001", "rates_wide"), "usdmxn")
    text = plan(df)
    assert "ReadSchema: struct<feed:string,date_val:date,usdmxn:double>" in text
    assert "usdaed" not in text


def test_pending_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan(jobs.pending_requests(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [In(status, [Failed,Requested])]" in text


def test_windows_are_partitioned_by_series(spark, data_root):
    text = plan(jobs.weekly_comparison(spark, f"{data_root}/sf0.001"))
    assert "Window [" in text
    assert "hashpartitioning(feed" in text
    assert "SinglePartition" not in text
