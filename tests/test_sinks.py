from decimal import Decimal

import pytest

from salestally.sinks.csv import read_csv_folder, sink_csv
from salestally.sinks.jdbc import upsert_statement
from salestally.sinks.warehouse import WarehouseTable


def test_csv_round_trip_keeps_awkward_text(spark, out_dir):
    # Invented rows with commas, doubled quotes, outer spaces and line breaks.
    rows = [(1, ' a, "b" ', Decimal("1.00")), (2, "line\nbreak", Decimal("-0.05")), (3, None, None)]
    df = spark.createDataFrame(rows, "k bigint, note string, amount decimal(18,2)")
    sink_csv(df, f"{out_dir}/t", sort_keys=["k"])
    back = read_csv_folder(spark, f"{out_dir}/t", df.schema, multiline=True)
    assert sorted(map(tuple, back.collect())) == rows


def test_reading_a_renamed_header_fails(spark, out_dir):
    df = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    sink_csv(df, f"{out_dir}/t")
    with pytest.raises(Exception):
        read_csv_folder(spark, f"{out_dir}/t", spark.createDataFrame([], "b bigint, a bigint").schema).collect()


def test_warehouse_table_ignores_uncommitted_versions(spark, out_dir):
    table = WarehouseTable(spark, f"{out_dir}/w")
    assert table.latest() is None
    v0 = spark.createDataFrame([(1, 1)], "k bigint, v bigint")
    table.commit(v0, run_date="2025-06-01")
    spark.createDataFrame([(9, 9)], "k bigint, v bigint").write.parquet(f"{out_dir}/w/v00000001-orphan")
    assert [tuple(r) for r in table.read().collect()] == [(1, 1)]
    assert table.committed_run_dates() == {"2025-06-01"}
    table.commit(spark.createDataFrame([(2, 2)], "k bigint, v bigint"), batch_id=7)
    assert [tuple(r) for r in table.read().collect()] == [(2, 2)]
    assert table.has_batch(7) and table.has_batch(6) and not table.has_batch(8)


def test_upsert_statements():
    mysql = upsert_statement("sales_aggregated", "stage", ["product_id"],
                             ["product_id", "total_quantity", "total_sale_amount"])
    assert mysql == ("INSERT INTO sales_aggregated (`product_id`, `total_quantity`, `total_sale_amount`) "
                     "SELECT `product_id`, `total_quantity`, `total_sale_amount` FROM stage "
                     "ON DUPLICATE KEY UPDATE `total_quantity` = VALUES(`total_quantity`), "
                     "`total_sale_amount` = VALUES(`total_sale_amount`)")
    merge = upsert_statement("t", "s", ["k"], ["k", "v"], dialect="ansi")
    assert merge == ('MERGE INTO t t USING s s ON (t."k" = s."k") WHEN MATCHED THEN UPDATE SET '
                     '"v" = s."v" WHEN NOT MATCHED THEN INSERT ("k", "v") VALUES (s."k", s."v")')
    assert "ON CONFLICT (\"k\") DO UPDATE SET \"v\" = EXCLUDED.\"v\"" in \
        upsert_statement("t", "s", ["k"], ["k", "v"], dialect="postgresql")




def test_jdbc_upsert_checks_keys_before_touching_the_database(spark):
    from salestally.sinks.jdbc import sink_jdbc_upsert

    sent = []
    schema = "product_id bigint, total_quantity bigint, total_sale_amount decimal(28,2)"
    repeated = spark.createDataFrame([(1, 1, Decimal("1.00")), (1, 2, Decimal("2.00"))], schema)
    with pytest.raises(ValueError):
        sink_jdbc_upsert(repeated, "jdbc:none", "sales_aggregated", ["product_id"], sent.append)
    empty = spark.createDataFrame([], schema)
    assert sink_jdbc_upsert(empty, "jdbc:none", "sales_aggregated", ["product_id"], sent.append) == 0
    assert sent == []


def test_jdbc_scan_needs_complete_partitioning(spark):
    from salestally.sources.jdbc import scan_jdbc

    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none", "online_sales", partition_column="sale_id", lower_bound=1)
