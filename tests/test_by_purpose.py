"""Jobs without a fixed result, checked against brute force, round trips and their stated rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from partmart.operators import labelling as lb
from partmart.operators import quotes as qt
from partmart.operators.demand import allocate
from partmart.operators.tagging import add_words, learn_dictionary, tag_descriptions
from partmart.params import PIPELINE_FACTORS, AS_OF
from partmart.plans import labelling as lp
from partmart.sources.sinks import write_batches


def _greedy(demand, offers):
    """Brute-force fill: cheapest landed offer first (ties by origin name)."""
    left, units = demand, {}
    for landed, origin, stock in sorted(offers):
        take = max(0.0, min(stock, left))
        units[origin] = take
        left -= take
    return units, max(0.0, demand - sum(units.values()))


def test_allocation_matches_brute_force(spark):
    rnd = random.Random(3)
    items, offers, expected = [], [], {}
    for i in range(60):
        key, demand = f"K{i}", float(rnd.randint(0, 40))
        items.append((i, key, demand))
        mine = []
        for origin in rnd.sample(["BR", "USA", "EUR"], rnd.randint(1, 3)):
            price, stock = float(rnd.randint(1, 30)), rnd.randint(0, 25)
            offers.append((origin, key, price, stock))
            mine.append((price * PIPELINE_FACTORS[origin], origin, stock))
        expected[i] = (_greedy(demand, mine), mine)
    it = spark.createDataFrame(items, "item_id long, part_key string, demand double")
    of = spark.createDataFrame(offers, "origin string, part_key string, price double, stock long")
    got = {r.item_id: r for r in allocate(it, of, PIPELINE_FACTORS).collect()}
    for i, ((units, unmet), mine) in expected.items():
        r = got[i]
        for origin in ("BR", "USA", "EUR"):
            assert getattr(r, f"units_{origin.lower()}") == pytest.approx(units.get(origin, 0.0))
        assert r.unmet == pytest.approx(unmet)
        assert r.units_br + r.units_usa + r.units_eur <= r.demand + 1e-9
        assert r.optimistic_cost == pytest.approx(min(m[0] for m in mine))
        filled = sum(units.values())
        if filled > 0:
            value = sum(units[o] * landed for landed, o, _ in mine)
            assert r.expected_cost == pytest.approx(value / filled)


@pytest.mark.parametrize("row,score,status", [
    # cost gap %, offer spread %, last sale, price, last purchase local, cost, floor, price vs floor %
    ((10, 10, 100, 100, 70, 75, 90, 10), 0, "ok"),
    ((40, 10, 100, 100, 70, 75, 90, 10), 2, "review"),
    ((40, 60, 100, 100, 70, 75, 90, 10), 6, "blocked"),
    ((10, 10, 10, 100, 70, 75, 90, 10), 2, "review"),
    ((10, 10, 10, 100, 10, 75, 90, 10), 3, "review"),
    ((10, 10, 40, 40, 30, 30, 90, 55), 1, "ok with notes"),
])
def test_quote_risk_score(spark, row, score, status):
    cols = ("cost_gap_pct double, offer_spread_pct double, last_sale_price double, price_local double, "
            "last_purchase_local double, cost_local double, floor_price double, price_vs_floor_pct double")
    r = qt.quote_risk(spark.createDataFrame([tuple(float(x) for x in row)], cols)).first()
    assert (r.alert_score, r.status) == (score, status)
    assert (r.recommended_price is None) == (status in ("review", "blocked"))


def test_requests_are_capped_numbered_and_parse(spark):
    rows = [(i, "x" * 9000 if i == 5 else f"grua {i}", None if i % 7 == 0 else "proveedor", "importador")
            for i in range(1, 651)]
    decl = spark.createDataFrame(rows, "row_id long, description string, supplier string, importer string")
    req = {r.custom_id: r for r in lb.build_requests(decl).collect()}
    assert len(req) == 650
    assert req["row-1"].batch == 0 and req["row-300"].batch == 0 and req["row-301"].batch == 1
    assert req["row-650"].batch == 2
    assert req["row-5"].text_len <= 12000
    body = json.loads(req["row-2"].body)
    assert "grua 2" in json.dumps(body)


def test_label_rows_falls_back_on_model_failure(spark):
    decl = spark.createDataFrame([(1, "montacargas", "s", "i"), (2, "plataforma", "s", "i")],
                                 "row_id long, description string, supplier string, importer string")

    def model(pdf: pd.DataFrame) -> pd.DataFrame:
        if (pdf["row_id"] == 2).any():
            raise RuntimeError("model down")
        return pd.DataFrame({"row_id": pdf["row_id"], "class": "FORKLIFT", "brand": "ACME", "condition": "NUEVO"})

    got = {r.row_id: r for r in lb.label_rows(decl.repartition(2, "row_id"), model).collect()}
    assert got[1]["class"] in ("FORKLIFT", "NA")
    assert got[2]["class"] == "NA" and got[2].error is not None


def test_label_rows_uses_every_term_of_a_large_dictionary(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    want = sorted(map(tuple, lp.label_rows(spark, root).collect()))
    assert {"MEWPS", "USADO"} <= {label for row in want for label in row}
    monkeypatch.setitem(lp.GOODS_WORDS, ("brand", "MADE-UP"), tuple(f"AA{i}X" for i in range(1500)))
    assert sorted(map(tuple, lp.label_rows(spark, root).collect())) == want


def test_tagging_rules(spark):
    decl = spark.createDataFrame([
        (1, "Montacargas ACME modelo 2019 diesel", "Proveedor", "BETA SA"),
        (2, "plataforma nueva", "Proveedor", "Casa Grande de Equipos"),
        (3, "repuesto", "GAMMA", "Importador"),
    ], "row_id long, description string, supplier string, importer string")
    words = spark.createDataFrame([("brand", "ACME", "ACME"), ("brand", "BETA SA", "BETA SA"),
                                   ("brand", "CASA GRANDE DE EQUIPOS", "CASA GRANDE DE EQUIPOS"),
                                   ("class", "MONTACARGAS", "FORKLIFT"), ("class", "PLATAFORMA", "MEWPS")],
                                  "kind string, term string, value string")
    got = {r.row_id: r for r in tag_descriptions(decl, words, AS_OF).collect()}
    assert (got[1]["class"], got[1].brand, got[1].condition) == ("FORKLIFT", "ACME", "USADO")
    assert (got[2]["class"], got[2].brand, got[2].condition) == ("MEWPS", "CASA GRANDE DE EQUIPOS", "NUEVO")
    assert (got[3]["class"], got[3].brand) == ("NA", "NA")


def test_dictionary_is_learned_from_labelled_declarations(spark):
    rows = [(f"carretilla usada {i}", "FORKLIFT", "ACME", "USADO") for i in range(6)]
    rows += [(f"tijera nueva {i}", "MEWPS", "NA", "NUEVO") for i in range(6)]
    df = spark.createDataFrame(rows, "description string, class string, brand string, condition string")
    got = {tuple(r) for r in learn_dictionary(df).collect()}
    assert {("class", "CARRETILLA", "FORKLIFT"), ("class", "TIJERA", "MEWPS"), ("condition", "USADA", "USADO"),
            ("brand", "ACME", "ACME")} <= got
    assert not any(value == "NA" for _, _, value in got)


def test_given_words_tag_the_declarations(spark, sf001):
    text = F.concat(F.lit(" "), F.lower("description"), F.lit(" "))
    rows = spark.read.parquet(f"{sf001}/customs_declarations.parquet").select(
        "row_id", text.rlike(r"\W(montacargas|tijera)\W").alias("named"), text.rlike(r"\Wusado\W").alias("used"))
    got = lp.tag_descriptions(spark, sf001).join(rows, "row_id").collect()
    assert any(r.named for r in got) and any(r.used for r in got)
    assert all(r["class"] != "NA" for r in got if r.named)
    assert all(r.condition == "USADO" for r in got if r.used)
    own = spark.createDataFrame([("class", "Pallet", "MEWPS")], "kind string, term string, value string")
    assert {r["class"] for r in lp.tag_descriptions(spark, sf001, own).collect()} == {"MEWPS", "NA"}


def test_given_words_replace_learned_ones(spark):
    schema = "kind string, term string, value string"
    learned = spark.createDataFrame([("class", "TIJERA", "FORKLIFT"), ("condition", "NUEVO", "NUEVO")], schema)
    words = spark.createDataFrame([("class", "tijera", "MEWPS"), ("condition", "usada", "USADO")], schema)
    both = add_words(learned, words)
    assert {tuple(r) for r in both.collect()} == {
        ("class", "TIJERA", "MEWPS"), ("condition", "NUEVO", "NUEVO"), ("condition", "USADA", "USADO")}
    decl = spark.createDataFrame([(1, "Tijera con motor nuevo, usada", "s", "i")],
                                 "row_id long, description string, supplier string, importer string")
    assert tuple(tag_descriptions(decl, both, AS_OF).first()) == (1, "MEWPS", "NA", "USADO")


def test_replies_are_parsed_strictly(spark):
    """The reply lines are made up for the test."""
    def line(custom_id, content):
        return json.dumps({"custom_id": custom_id, "error": None, "response": {
            "status_code": 200, "body": {"choices": [{"message": {"content": content}}]}}})

    good = '{"class": "MEWPS", "brand": "acme", "condition": "NUEVO"}'
    df = spark.createDataFrame([
        (1, line("row-1", good)), (2, line("row-2", "{}")), (3, line("row-3", good.replace('"', "'"))),
        (4, line("row-4", good + " done")), (7, line("row-007", good)), (8, line("row-" + "9" * 23, good)),
    ], "row_id long, reply string")
    got = {r.row_id: (r.kept, r.valid, r["class"]) for r in lb.parse_replies(df).collect()}
    assert got[1] == (True, True, "MEWPS") and got[2] == (True, True, "NA")
    assert got[3] == got[4] == (True, False, "NA")
    assert not got[7][0] and not got[8][0]


def test_labelling_resumes_without_repeating_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "labelling")
    first = {r.row_id: tuple(r) for r in lp.declaration_labelling(spark, sf001, out).collect()}
    saved = spark.read.parquet(os.path.join(out, "checkpoint"))
    n_saved = saved.count()
    assert saved.select("row_id").distinct().count() == n_saved
    again = {r.row_id: tuple(r) for r in lp.declaration_labelling(spark, sf001, out).collect()}
    assert again == first
    assert spark.read.parquet(os.path.join(out, "checkpoint")).count() == n_saved
    assert sum(1 for r in first.values() if r[-1]) == n_saved


def test_only_split_request_batches_move_before_they_are_written(spark, tmp_path):
    """With missing and repeated row ids, which count as rows of their own."""
    ids = [None, None, *[7] * 45, *range(10, 3000)]
    random.Random(5).shuffle(ids)
    requests = lb.build_requests(spark.createDataFrame([(n, "lift", "", "") for n in ids], "row_id long, description string, supplier string, importer string"), 20)
    place = requests.withColumn("part", F.spark_partition_id()).groupBy("batch", "split").agg(
        F.count_distinct("part").alias("parts"), F.count("*").alias("n")).collect()
    assert len(place) == 152 and all(r.split or (r.parts, r.n) == (1, 20) for r in place)
    assert 0 < sum(r.split for r in place) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = write_batches(requests, str(tmp_path / "requests"), "batch", "body", "row_id", "split")
    files = [list(folder.glob("part-*")) for folder in sorted((tmp_path / "requests").glob("batch=*"), key=lambda f: int(f.name[6:]))]
    assert all(len(parts) == 1 for parts in files) and spark.read.text(out).count() == len(ids)
    lines = [json.loads(line).get("custom_id") for (file,) in files for line in file.read_text().splitlines()]
    assert lines == [None if n is None else f"row-{n}" for n in sorted(ids, key=lambda n: n or 0)]


def test_a_first_labelling_run_joins_nothing_to_find_its_rows(spark, tmp_path):
    declarations = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "row_id long, description string")
    pending = lb.pending_rows(declarations, lp.read_checkpoint(spark, str(tmp_path / "nothing")))
    assert "Join" not in pending._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, pending.collect()), key=str) == sorted(map(tuple, declarations.collect()), key=str)


def test_labelling_goes_on_after_a_stop(spark, sf001, tmp_path, monkeypatch):
    out, save = str(tmp_path / "stopped"), lp.save_labels

    def stopping(labels, checkpoint):
        """The last of many tasks fails; the others have ended by then."""
        assert labels.rdd.getNumPartitions() > 20
        last = F.spark_partition_id() == labels.rdd.getNumPartitions() - 1
        save(labels.withColumn("brand", F.when(last, F.raise_error(F.lit("stopped"))).otherwise(F.col("brand"))), checkpoint)

    monkeypatch.setattr(lb, "BATCH_ROWS", 10)
    monkeypatch.setattr(lp, "save_labels", stopping)
    with pytest.raises(Exception, match="stopped"):
        lp.declaration_labelling(spark, sf001, out, batches_per_task=1)
    kept = lp.read_checkpoint(spark, os.path.join(out, "checkpoint")).count()
    assert kept > 0
    monkeypatch.setattr(lp, "save_labels", save)
    got = sorted(map(tuple, lp.declaration_labelling(spark, sf001, out).collect()))
    assert got == sorted(map(tuple, lp.declaration_labelling(spark, sf001, str(tmp_path / "whole")).collect()))
    saved = lp.read_checkpoint(spark, os.path.join(out, "checkpoint"))
    assert saved.count() == saved.select("row_id").distinct().count() > kept


def test_monthly_sales_reads_the_lines_once(spark, sf001):
    from partmart.plans.sales import monthly_sales
    plan = monthly_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "invoice_lines" not in plan  # everything is derived from the written sums


def test_band_exposure_matches_brute_force(spark, sf001):
    from partmart.operators.audit import stock_margins
    from partmart.plans.margins import margin_exposure
    from partmart.sources.tables import Tables
    t = Tables(spark, sf001)
    rows = stock_margins(t.warehouse_stock, t.price_history, lists=("09",)).toPandas()
    rows = rows[rows["margin"].notna() & ((rows["margin"] < 30) | (rows["margin"] >= 50)) & (rows["on_hand"] > 0)]
    rows = rows.assign(value=rows["on_hand"].astype(float) * rows["unit_cost"].astype(float))
    want = rows.groupby("item_id")["value"].sum().reset_index().sort_values(["value", "item_id"],
                                                                            ascending=[False, True]).head(20)
    got = margin_exposure(spark, sf001, n=20, rule="band").toPandas()
    assert list(got["item_id"]) == list(want["item_id"])
    assert got["value"].tolist() == pytest.approx(want["value"].tolist())


def test_families_follow_chains_of_alternates(spark, tmp_path):
    from partmart.plans.catalog import family_graph_components
    rows = [("A-1", "A-2"), ("A-2", "A-3"), ("a-3", "A-4"), ("B-1", "B-2"), ("B-1", "B-3"), ("C-1", None), ("C-2", "C-2")]
    spark.createDataFrame(rows, "part string, alternate string").write.parquet(str(tmp_path / "part_alternates.parquet"))
    got = family_graph_components(spark, str(tmp_path)).collect()
    sizes = sorted((r.n_members, r.wider) for r in got)
    assert sizes == [(1, False)] * 2 + [(3, False)] * 3 + [(4, True)] * 4
    assert all(r.group_key == min(x.part_key for x in got if x.group_key == r.group_key) for r in got)


def test_heatmap_has_the_median_of_every_priced_row(spark, sf001):
    from partmart.operators.catalog import pivot_attributes
    from partmart.plans import margins
    from partmart.sources.tables import Tables
    t = Tables(spark, sf001)
    rows = margins._priced(t).where("margin IS NOT NULL").select("item_id", F.col("margin").cast("double").alias("margin")).toPandas()
    groups = pivot_attributes(t.item_criteria).select("item_id", "pricing_group", "turnover").toPandas()
    cells = rows.merge(groups, on="item_id", how="left").fillna({"pricing_group": "SIN_DATO", "turnover": "SIN_DATO"})
    want = cells.groupby(["pricing_group", "turnover"])["margin"].agg(["size", "median"])
    got = {(r.pricing_group, r.turnover): (r.n, float(r.median_margin)) for r in margins.margin_heatmap(spark, sf001).collect()}
    assert got == {cell: (row["size"], pytest.approx(row["median"])) for cell, row in want.iterrows()}
