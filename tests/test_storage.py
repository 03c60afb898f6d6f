"""Publishing replaces tables instead of appending; the CSV load round-trips
the sources; the whole build gates models on their checks."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.csv_load import (SOURCES, has_broken_lines, load_raw_sources,
                                       load_raw_sources_inferred, read_csv_source, write_csv_source)
from dimforge.session import materialize
from dimforge.sources.store import publish_table
from tests import fixtures


def test_publish_replaces(spark, tmp_path):
    df = spark.range(5)
    publish_table(df, "t_replace", str(tmp_path))
    again = publish_table(df, "t_replace", str(tmp_path))
    assert again.count() == 5
    assert spark.table("t_replace").count() == 5


def test_csv_round_trip(spark, tmp_path):
    raw = fixtures.golden(spark)
    for name in SOURCES:
        write_csv_source(raw[name], f"{tmp_path}/csv/{name}")
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in
                  load_raw_sources(spark, f"{tmp_path}/csv", f"{tmp_path}/tables").collect()}
        assert counts == {n: raw[n].count() for n in SOURCES}
    for name in SOURCES:
        loaded = sorted(spark.table(name).collect(), key=str)
        assert loaded == sorted(raw[name].collect(), key=str)


def test_only_files_with_broken_lines_are_read_whole(spark, tmp_path):
    rows = fixtures.golden(spark)["raw_customers"]
    write_csv_source(rows, f"{tmp_path}/plain")
    write_csv_source(rows.withColumn("full_name", F.lit('two\nlines of "text"')), f"{tmp_path}/broken")
    assert not has_broken_lines(spark, f"{tmp_path}/plain") and has_broken_lines(spark, f"{tmp_path}/broken")
    for folder in ("plain", "broken"):
        assert read_csv_source(spark, f"{tmp_path}/{folder}", "raw_customers").count() == rows.count()


def test_csv_types_can_be_inferred(spark, tmp_path):
    orders = fixtures.golden(spark)["raw_orders"]
    write_csv_source(orders, f"{tmp_path}/raw_orders")
    found = read_csv_source(spark, f"{tmp_path}/raw_orders", "raw_orders", infer_schema=True, multi_line=False)
    types = dict(found.dtypes)
    assert found.columns == orders.columns and found.count() == orders.count()
    assert types["order_timestamp"] == "timestamp" and types["net_amount"] == "double"


@pytest.fixture()
def golden_folder(spark, tmp_path):
    for name, df in fixtures.golden(spark).items():
        df.write.parquet(f"{tmp_path}/data/{name}.parquet")
    return f"{tmp_path}/data"


def rounded(df):
    return sorted((tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_change_feed_applies_again_without_effect(spark, sf0001):
    fact = jobs.fct_orders_upsert(spark, sf0001)
    daily = jobs.agg_revenue_daily_refresh(spark, sf0001)
    stored = Warehouse(spark, sf0001, stored={"fct_orders": fact, "agg_revenue_daily": daily})
    assert rounded(jobs.fct_orders_upsert(spark, stored)) == rounded(fact)
    assert rounded(jobs.agg_revenue_daily_refresh(spark, stored)) == rounded(daily)


#: One made-up column for each case, and the type it must get.
COLUMNS = {
    "long": (["1", "-7", "+3", "9223372036854775807", ""], "long"),
    "beyond_long": (["1", "9223372036854775808", "", "", "2"], "double"),
    "double": (["1", "2.50", "-.5", "1e3", "7."], "double"),
    "endless": (["1e999", "1", "2", "3", "4"], "string"),
    "date": (["2024-02-29", "2024-01-01", "", "0001-01-01", "2024-12-31"], "date"),
    "no_date": (["2024-02-30", "2024-01-01", "", "", ""], "string"),
    "time": (["2024-01-01T00:00:00Z", "2024-01-01T10:00:00.123456+02:00", "", "", "2024-05-05T12:00"], "timestamp"),
    "date_and_time": (["2024-01-01", "2024-01-01T00:00:00Z", "", "", ""], "string"),
    "blank": ([" ", "1", "2", "3", "4"], "string"),
    "empty": (["", "", "", "", ""], "string"),
    "break": (["a\nb", 'say "x"', "", "1", ""], "string"),
}


def test_types_follow_from_all_values(spark, tmp_path):
    cells = list(zip(*[values for values, _ in COLUMNS.values()]))
    quoted = [",".join('"' + v.replace('"', '""') + '"' if (i + k) % 2 or not v.isalnum() else v
                       for k, v in enumerate(row)) for i, row in enumerate(cells)]
    results = []
    for name, files in (("a", [quoted]), ("b", [quoted[3:], quoted[:3][::-1]])):
        folder = tmp_path / name / "shop"
        folder.mkdir(parents=True)
        for i, lines in enumerate(files):
            (folder / f"{i}.csv").write_text("\n".join([",".join(COLUMNS), *lines]) + "\n")
        for _ in range(2):
            report = load_raw_sources_inferred(spark, str(tmp_path / name), f"{tmp_path}/tables", ["shop"]).collect()
            table = spark.table("shop")
            results.append((report, table.dtypes, sorted(table.collect(), key=str)))
    assert all(r == results[0] for r in results)
    assert [(r.column_name, r.position, r.data_type, r.filled_values) for r in results[0][0]] == [
        (name, i, kind, sum(v != "" for v in values)) for i, (name, (values, kind)) in enumerate(COLUMNS.items(), 1)]
    assert dict(results[0][1])["long"] == "bigint" and len(results[0][2]) == 5


def test_inferred_types_fit_the_sources(spark, tmp_path, sf0001):
    raw = Warehouse(spark, sf0001)
    for name in SOURCES:
        write_csv_source(raw.raw(name), f"{tmp_path}/csv/{name}")
    report = load_raw_sources_inferred(spark, f"{tmp_path}/csv", f"{tmp_path}/tables").collect()
    short = {"bigint": "long"}
    assert [(r.table_name, r.column_name, r.data_type) for r in report] == [
        (name, column, short.get(kind, kind)) for name in SOURCES for column, kind in raw.raw(name).dtypes]
    for name in SOURCES:
        assert spark.table(name).count() == raw.raw(name).count()


def test_erased_person_leaves_no_trace(spark, odd):
    w = Warehouse(spark, odd)
    sizes = {name: w.raw(name).count() for name in (*SOURCES, "raw_order_changes")}
    report = {r.table_name: r for r in jobs.erase_customer_data(spark, w, " Procurement@Orvane-Supply.example\u00a0").collect()}
    assert {n: r.rows_before for n, r in report.items()} == sizes
    assert report["raw_customers"].rows_deleted > 0 and report["raw_tier_history"].rows_deleted > 0
    assert report["raw_orders"].rows_anonymized > 0 and report["raw_orders"].rows_deleted == 0
    new = Warehouse(spark, odd, raw_overrides={n: spark.table(f"{n}_erased") for n in sizes})
    for name, size in sizes.items():
        assert new.raw(name).columns == w.raw(name).columns
        assert new.raw(name).count() == size - report[name].rows_deleted
    assert new.raw("raw_orders").drop("customer_email").exceptAll(w.raw("raw_orders").drop("customer_email")).isEmpty()
    assert not new.raw("raw_customers").where("lower(email) like '%procurement@orvane%'").count()
    again = Warehouse(spark, odd, raw_overrides={n: materialize(new.raw(n)) for n in sizes})
    assert all(r.rows_deleted == r.rows_anonymized == 0 for r in jobs.erase_customer_data(spark, again).collect())


def test_every_record_leads_to_its_master(spark, odd):
    golden = jobs.crm_golden_records(spark, odd)
    crosswalk = spark.table("crm_crosswalk")
    assert crosswalk.count() == Warehouse(spark, odd).raw("raw_customers").count()
    merged = crosswalk.groupBy("master_crm_id").count()
    assert merged.exceptAll(golden.select("master_crm_id", "record_count")).isEmpty()


def test_dashboard_reads_published_rollups_only(spark, golden_folder):
    w = Warehouse(spark, golden_folder)
    later = Warehouse(spark, golden_folder, as_of=w.as_of + timedelta(days=3))
    now, then = ({r.region: r for r in jobs.dashboard_refresh(spark, x).collect()} for x in (w, later))
    assert now["West"].buyers == 1 and now["West"].customers == 2
    for region, row in now.items():
        days = row.average_days_since_last_order
        assert then[region].average_days_since_last_order == (days if days is None else days + 3)
        assert then[region][:5] == row[:5]
    assert spark.table("revenue_trend_monthly").count() and spark.table("tier_distribution").count()
