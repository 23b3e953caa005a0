"""Readers of uploaded files, schema binding and writers, on small files written here (made-up rows)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from partmart.sources import files, sinks
from partmart.sources.conform import SUPPLIER_LIST_COLUMNS, conform_columns
from partmart.sources.tables import SCHEMAS, read_table


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return str(path)


def test_declared_schemas_read_the_tables(spark, sf001):
    for name, ddl in SCHEMAS.items():
        declared = read_table(spark, sf001, name)
        stored = spark.read.parquet(f"{sf001}/{name}.parquet")
        assert [f.dataType for f in declared.schema] == [f.dataType for f in stored.schema], name


def test_read_delimited_keeps_text_keys(spark, tmp_path):
    path = _write(tmp_path / "list.csv", "ref;precio;nota\n007;1,5;NA\nÑ-1;2;\n", encoding="latin-1")
    df = files.read_delimited(spark, path, "ref string, precio string, nota string", sep=";", encoding="latin-1")
    rows = df.collect()
    assert [r.ref for r in rows] == ["007", "Ñ-1"]
    assert rows[0].nota == "NA" and rows[1].nota is None


def test_read_price_list_by_position(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(13))
    def row(key, dealer="", price="", stock=""):
        cells = [key, "", "", "", "", dealer, "", "", price, "", "", "", stock]
        return ",".join(cells)

    lines = [header, row("84-01", dealer='"1.234,50"', stock="7"), row(" ", price="1", stock="1"),
             row("84_01", price="99", stock="3"), row("85-02", price="3", stock="0")]
    path = _write(tmp_path / "usa.csv", "\n".join(lines) + "\n")
    df = files.read_price_list(spark, path, "USA", stock_position=files.STOCK_POSITIONS["USA"],
                               dealer_positions=(5,))
    got = {r.part_key: r for r in df.collect()}
    assert set(got) == {"84-01", "85-02"}
    assert got["84-01"].stock == 7 and got["84-01"].price is None and got["84-01"].dealer_net_1 == 1234.5
    assert float(got["85-02"].price) == 3.0


def test_read_export_folder_drops_repeated_headers(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    _write(folder / "batch1.csv", "part,stock\nA1,3\npart,stock\nA2,x\n")
    _write(folder / "batch2.csv", "part,stock\nB1,5\n")
    df = files.read_export_folder(spark, str(folder / "*.csv"), "part string, stock long")
    got = sorted((r.part, r.stock, r.source_file) for r in df.collect())
    assert got == [("A1", 3, "batch1.csv"), ("A2", None, "batch1.csv"), ("B1", 5, "batch2.csv")]


def test_read_key_list_picks_the_key_column(spark, tmp_path):
    path = _write(tmp_path / "keys.csv", "cantidad,Referencia\n1,84000001.0\n2,84000001\n3,\n")
    from partmart.operators.catalog import read_key_list
    keys = read_key_list(files.read_key_list(spark, path)).collect()
    assert [(k.request_key, k.position) for k in keys] == [("84000001", 0)]


def test_conform_columns(spark):
    upload = spark.createDataFrame([(1, "A", "BR", "2.5", 3)], "Ordinal long, ` PART ` string, origen string, "
                                                                "PRECIO string, STOCK long")
    row = conform_columns(upload, SUPPLIER_LIST_COLUMNS).first()
    assert (row.part, row.origin, float(row.price), row.stock, row.dealer_net_text) == ("A", "BR", 2.5, 3, None)
    with pytest.raises(ValueError, match="price"):
        conform_columns(upload.drop("PRECIO"), SUPPLIER_LIST_COLUMNS)


def test_write_report_has_one_header_and_a_bom(spark, tmp_path):
    df = spark.createDataFrame([(1, "crítico", ["a", "b"]), (2, "ok", [])], "item_id long, sev string, tags array<string>")
    out = sinks.write_report(df, str(tmp_path / "report"), {"item_id": "Referencia", "sev": "Severidad"})
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), "rb") as fh:
        data = fh.read()
    assert data.startswith(b"\xef\xbb\xbfReferencia;Severidad;tags")
    assert data.decode("utf-8").count("Referencia") == 1 and "crítico;a, b" in data.decode("utf-8")


def test_write_batches_one_file_per_batch(spark, tmp_path):
    df = spark.range(450).select(F.floor(F.col("id") / 198).cast("int").alias("batch"),
                                 F.col("id").cast("string").alias("key"))
    out = sinks.write_batches(df, str(tmp_path / "batches"), "batch", "key")
    folders = sorted(p for p in os.listdir(out) if p.startswith("batch="))
    assert folders == ["batch=0", "batch=1", "batch=2"]
    for f in folders:
        assert len([p for p in os.listdir(os.path.join(out, f)) if p.startswith("part-")]) == 1


def test_write_marts_and_query_them(spark, tmp_path):
    root = str(tmp_path / "marts")
    written = sinks.write_marts({"a": spark.range(10).withColumnRenamed("id", "x")}, root)
    assert written["a"].count() == 10
    sinks.write_marts({"b": spark.range(3)}, root)
    res = sinks.query_marts(spark, root, ["a"], "SELECT x FROM a WHERE x > 2 ORDER BY x", limit=2)
    assert [r.x for r in res.collect()] == [3, 4]


def test_readers_find_the_newest_build_of_a_mart(spark, tmp_path):
    root = str(tmp_path / "marts")
    for n in (2, 5):
        sinks.write_marts({"a": spark.range(n)}, root)
        assert sinks.read_mart(spark, root, "a").count() == n
    with pytest.raises(ValueError, match="no build of mart b"):
        sinks.read_mart(spark, root, "b")


def test_a_quote_can_be_repeated_into_the_same_folder(spark, sf001, tmp_path):
    from partmart.plans.quotes import bulk_quote
    rows = [bulk_quote(spark, sf001, str(tmp_path / "quotes")).count() for _ in range(2)]
    assert rows[0] == rows[1] > 0
    assert len(os.listdir(tmp_path / "quotes" / "quote_sheet_report")) == 2
