from pyspark.sql import functions as F

from cartwheel.functions.literals import (canonical_json, canonical_text, normalize_list_text,
                                          normalize_object_text)


def test_python_rules():
    assert canonical_text(None) is None
    assert canonical_text("No_Choice") is None
    assert canonical_text("junk") is None
    assert canonical_text("{'a': 1} junk") is None
    assert canonical_text("") is None
    assert canonical_text("{'a': None}") == '{"a":null}'
    assert canonical_text("{'a': True}") == '{"a":true}'
    assert canonical_text("{'a': (1,2)}") == '{"a":[1,2]}'
    assert canonical_text("{'a': \"it's\"}") == '{"a":"it\'s"}'
    assert canonical_text('{"a": true}') == '{"a":true}'
    assert canonical_text("{'b': 1, 'a': '7', 'c': 1.5}") == '{"a":"7","b":1,"c":1.5}'
    assert canonical_text("[{'product_id': '7', 'quantity': 1}]") == '[{"product_id":"7","quantity":1}]'


# Made-up payload and basket texts covering both the fast path and the odd rows.
CORPUS = [
    "{'search_keywords': 'linen shirt'}", "{'product_id': 1813, 'quantity': 1, 'item_price': 74400}",
    '{"product_id": 1777, "gift_wrap": true, "note": null}', "{'keywords': None}", "{'flag': True}",
    "{'size': ('S', 'M')}", "{'a': 1} junk", "junk", "", "No_Choice", "[]", "{}",
    "[{'product_id':6380,'quantity':5,'item_price':28300},{'product_id':4033,'quantity':1,'item_price':80400}]",
    "[{'product_id': '10617', 'quantity': 1, 'item_price': 108400}]",
    "[{'product_id': 2553, 'quantity': 1.5, 'item_price': 158900}]",
    "[{'product_id': 2318, 'quantity'", "N/A", "{'a': 1, 'a': 2}", "{'a': 5.50}", "{'a': 0.01}",
    "{'b': 'é', 'a': 'ü'}", "{'a': 'x\\ny'}", "  {'a': 1}", "{'a': 1,}", "[1, 2]", "'text'", "7",
    "{'k': 123456789012345678901}", "{'a': -0}", "{1: 'int key'}", "{'a': {1, 2}}",
]


def test_native_and_python_paths_agree(spark):
    df = spark.createDataFrame([(t,) for t in CORPUS] + [(None,)], "t string")
    got = {r["t"]: r["c"] for r in df.select("t", canonical_json(F.col("t")).alias("c")).collect()}
    for text in CORPUS:
        assert got[text] == canonical_text(text), text
    assert got[None] is None


def test_normalising_twice_equals_once(spark):
    df = spark.createDataFrame([(t,) for t in CORPUS] + [(None,)], "t string")
    once = df.select(normalize_object_text(F.col("t")).alias("o"), normalize_list_text(F.col("t")).alias("l"))
    twice = once.select(normalize_object_text(F.col("o")).alias("o2"), normalize_list_text(F.col("l")).alias("l2"),
                        "o", "l")
    for r in twice.collect():
        assert r["o"] == r["o2"] and r["l"] == r["l2"]


def test_fallbacks(spark):
    df = spark.createDataFrame([(None,), ("No_Choice",), ("junk",), ("{}",)], "t string")
    rows = df.select(normalize_object_text(F.col("t")).alias("o"),
                     normalize_list_text(F.col("t"), lists_only=True).alias("l")).collect()
    assert [r["o"] for r in rows] == ["{}", "{}", "{}", "{}"]
    assert [r["l"] for r in rows] == ["[]", "[]", "[]", "[]"]
