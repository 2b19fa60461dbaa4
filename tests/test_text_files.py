"""Text files give the same tables as the rows they were written from, and reports open a stored warehouse."""

import pytest
from pyspark.sql import functions as F

from basketlab.operators.warehouse import Warehouse
from basketlab.plans.kpi_report import KPIS, kpi_report
from basketlab.plans.loading import load_core
from basketlab.plans.text_load import load_text_files
from basketlab.schemas import RAW_SCHEMAS
from basketlab.sources.store import TableStore
from basketlab.sources.tables import CORE_TABLES, RawTables, read_table
from basketlab.sources.text_files import read_text_table, text_path, write_text_table
from tests.conftest import sf_dir

# Names made up to be hard to read back.
NAMES = ["plain", "", None, " both ends ", "a,b\tc", 'say "cheese"', '"', "two\nlines", "carriage\r\nreturn", "007", "crème", "\\", 'end\\"', "NULL", "#"]


@pytest.mark.parametrize("name", ["products", "food_facts"])
def test_values_survive(spark, scratch, name):
    if name == "products":
        table = spark.createDataFrame([(k, text, 1, None) for k, text in enumerate(NAMES)], RAW_SCHEMAS[name])
    else:
        some = read_table(spark, sf_dir("0.001"), name)
        odd = spark.createDataFrame([(text,) for text in NAMES], "odd STRING")
        table = some.limit(3).crossJoin(odd).withColumn("ingredients_text", F.col("odd")).withColumn("code", F.col("odd")).drop("odd")
        table = table.unionByName(some)
    write_text_table(table, scratch, name)
    back = read_text_table(spark, scratch, name)
    assert back.dtypes == table.dtypes
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_columns_are_found_by_their_header(spark, scratch):
    rows = spark.createDataFrame([("x", "dairy", 3)], "more STRING, Department STRING, `department-id` INT")
    write_text_table(rows, scratch, "departments")
    assert [tuple(r) for r in read_text_table(spark, scratch, "departments").collect()] == [(3, "dairy")]
    write_text_table(rows.drop("Department"), scratch, "aisles")
    with pytest.raises(ValueError, match="aisle"):
        read_text_table(spark, scratch, "aisles")


def test_load_equals_the_load_of_the_tables_and_feeds_the_report(spark, scratch):
    folder = sf_dir("0.001")
    for name in (*CORE_TABLES, "food_facts", "holiday_dates"):
        if name != "holiday_dates":
            write_text_table(read_table(spark, folder, name), scratch, name)
    published = TableStore(spark, f"{scratch}/published")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):  # one file is missing: nothing is written
        load_text_files(spark, scratch, published)
    assert published.committed() == {}

    write_text_table(read_table(spark, folder, "holiday_dates"), scratch, "holiday_dates")
    report = {r.table_name: r for r in load_text_files(spark, scratch, published).collect()}
    direct = TableStore(spark, f"{scratch}/direct")
    expected = load_core(RawTables.read(spark, folder), direct).collect()
    assert len(report) == 8
    for table, rows, rejected in expected:
        assert (report[table].row_count, report[table].rejected_count) == (rows, rejected)
        assert published.read(table).exceptAll(direct.read(table)).isEmpty()
    products = direct.read("products").collect()
    assert report["products"].text_chars == sum(len(r.product_name) for r in products)
    gaps = [r.days_since_prior_order for r in direct.read("orders").collect()]
    assert report["orders"].null_values == gaps.count(None)

    figures = {(r.kpi, r.item): r.value for r in kpi_report(Warehouse.stored(published)).collect()}
    raw = Warehouse.read(spark, folder)
    expected = {}
    for kpi, item, value in KPIS:
        for row in kpi(raw).collect():
            expected[kpi.__name__, "all" if item is None else str(row[item])] = float(row[value])
    assert figures == expected
