"""The summary document, the text lines, and the loading of outside files."""

import os
import tempfile

from pyspark.sql import functions as F

from supplyscope.functions.expr import html_escape
from supplyscope.plans import ingest
from supplyscope.sources.tables import read_table

from .compare import duck, rows_equal


def test_html_escape_leaves_no_markup(spark):
    # An invented name with markup in it.
    row = spark.createDataFrame([("<b>A & 'B'</b> \"C\" &amp;",)], "s string").select(html_escape("s")).first()
    assert row[0] == "&lt;b&gt;A &amp; &#x27;B&#x27;&lt;/b&gt; &quot;C&quot; &amp;amp;"


def test_external_file_is_appended_once_per_key(spark):
    folder = tempfile.mkdtemp(prefix="skus-")
    path = os.path.join(folder, "skus.csv")
    with open(path, "w", encoding="latin-1") as f:  # invented products
        f.write("sku,name\nA1,Café table\nA1,Café table\nB2, two blanks \n,no key\n")
    table = os.path.join(folder, "store")
    first = ingest.load_external_csv(spark, path, "sku", table, encoding="ISO-8859-1")
    assert sorted(map(tuple, first.collect())) == [("A1", "Café table"), ("B2", " two blanks ")]
    assert ingest.load_external_csv(spark, path, "sku", table, encoding="ISO-8859-1").count() == 0
    assert spark.read.parquet(table).count() == 2


def test_csv_tables_are_read_with_their_types(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="csv-")
    orders = read_table(spark, sf0001, "purchase_orders")
    orders.write.option("header", True).csv(os.path.join(folder, "purchase_orders.csv"))
    back = read_table(spark, folder, "purchase_orders", "csv")
    assert back.dtypes == orders.dtypes
    sums = [F.count("*"), F.sum("order_cost"), F.min("order_date"), F.max("expected_delivery_date"), F.sum("is_holiday_order"), F.count("container_shortage_flag")]
    ok, msg = rows_equal(back.agg(*sums).collect(), duck(sf0001).execute("""SELECT count(*), sum(order_cost), min(order_date),
        max(expected_delivery_date), sum(is_holiday_order), count(container_shortage_flag) FROM purchase_orders""").fetchall())
    assert ok, msg
