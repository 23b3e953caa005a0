"""Which reply lines a labelling run uses. All lines are made up for the test, the broken ones on purpose."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from partmart.operators import labelling as lb


def reply(row="row-7", status=200, content='{"class": "FORKLIFT", "brand": " x ", "condition": "usado"}', **more) -> str:
    return json.dumps({"custom_id": row, "error": None, "response": {"status_code": status, "body": {"choices": [{"message": {"content": content}}]}}} | more)


GOOD = reply()
LINES = {
    GOOD: None, f"  {GOOD}\t\r\n": None, reply(content="no labels"): None,
    GOOD + " done": "bad_json", GOOD + GOOD: "bad_json", f"{GOOD},{GOOD}": "bad_json", GOOD + "}": "bad_json", GOOD + "]": "bad_json", GOOD + ",": "bad_json",
    GOOD + '],"a":[': "bad_json", GOOD[:-5]: "bad_json", GOOD.replace('"', "'"): "bad_json", f"[{GOOD}]": "bad_json", '"text"': "bad_json", "200": "bad_json",
    reply("row-007"): "foreign_id", reply("row-8"): "foreign_id", reply("row-99999999999999999999999"): "foreign_id", reply(7): "foreign_id", reply(None): "foreign_id",
    "{}": "foreign_id", reply(" row-7"): "foreign_id", reply("row-8", 500): "foreign_id",
    reply(status=500): "error_status", reply(status=None): "error_status", reply(error={"code": 1}): "error_status", reply(error="late"): "error_status",
    '{"custom_id": "row-7"}': "error_status", reply(response="none"): "error_status",
}


def test_every_unusable_line_has_its_first_cause(spark):
    lines = spark.createDataFrame([*LINES, None, "", " \t "], "string").withColumnRenamed("value", "line").withColumn("n", F.lit(1))
    declarations = spark.createDataFrame([(7,), (7,), (9,)], "row_id long")
    got = {r.line: r.cause for r in lb.quarantined_lines(lines, declarations).collect()}
    assert got == {line: cause for line, cause in LINES.items() if cause}


@pytest.mark.parametrize("content, valid", [
    ('{"class": "MEWPS"}', True), ('```json\n{"class": "MEWPS"}\n```', True), ('{"class": "MEWPS"} {"class": "FORKLIFT"}', False),
    ('{"class": "MEWPS"} as I said}', False), ("{'class': 'MEWPS'}", False), ('[{"class": "MEWPS"}]', False), (None, False)])
def test_labels_come_from_exactly_one_object(spark, content, valid):
    row = lb.parse_replies(spark.createDataFrame([(7, reply(content=content))], "row_id long, reply string")).first()
    assert (row.kept, row.valid, row["class"]) == (True, valid, "MEWPS" if valid else "NA")


def test_lines_with_text_after_the_object_are_dropped(spark):
    rows = spark.createDataFrame([(7, GOOD), (7, GOOD + " done"), (7, GOOD.replace('"', "'"))], "row_id long, reply string")
    assert sorted(r.kept for r in lb.parse_replies(rows).collect()) == [False, False, True]
