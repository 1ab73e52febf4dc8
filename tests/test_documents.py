"""The whole-object check agrees with a strict JSON parser."""

import json

from strata.functions.documents import is_json_object
from strata.operators.flatten import flatten_children, flatten_entities, parse_pages, snapshot_verdicts
from strata.operators.history import field_inventory

# Made-up payloads: valid objects, truncated text, other roots and trailing text.
PAYLOADS = [
    '{"list":[1]}', '{"list":[1]} xyz', '{"list":[1]} }', '  {"a":1}  \n', "[1]", '{"a":1}{"b":2}',
    '{"a":', '{"a":1}] [1', '{"a":1}, 5', '{"a":1}, "b": 2', "{}", "", "null", '"s"',
    '{"a":{"b":[1,{"c":"}"}]}}', '\t{"a":"]"}\r\n', '{"a":1}]', '{"a":[1,}', ' x{"a":1}', None,
    "{'list':[]}", '{"a":1,"a":2}', '{"a":1}, null',
]


def _strict(p):
    if p is None:
        return False
    try:
        return isinstance(json.loads(p), dict)
    except ValueError:
        return False


def test_whole_object_check_matches_strict_parser(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "i int, p string")
    got = {r.i: r.o for r in df.select("i", is_json_object("p").alias("o")).collect()}
    assert got == {i: _strict(p) for i, p in enumerate(PAYLOADS)}


# A made-up page with entries, names and children of every JSON type.
MIXED = (
    '{"list":[{"id":1,"name":"A","starPowers":[9,{"id":3,"name":"p"},null,{"id":4,"name":5}]},5,null,{"id":"2","name":"B"},'
    '{"id":6,"name":7,"rarity":{"name":1},"class":[2]},"{\\"id\\":8}",[1],{"id":2.0,"name":"C","gadgets":{"id":1}}]}'
)


def test_every_entry_of_a_mixed_page_is_kept(spark):
    page = [(1, 0, "s", None, MIXED)]
    pages = spark.createDataFrame(page, "snapshot_id long, part_no int, source string, extracted_at timestamp_ntz, payload string")
    rows = flatten_entities(pages).orderBy("pos").collect()
    assert [(r["id"], r["name"], r["tier"], r["category"]) for r in rows] == [
        (1, "A", None, None), (None,) * 4, (None,) * 4, (None, "B", None, None), (6, None, None, None), (None,) * 4, (None,) * 4,
        (None, "C", None, None),
    ]
    powers = flatten_children(pages, "power").orderBy("child_pos").collect()
    assert [(r["pos"], r["child_pos"], r["id"], r["name"]) for r in powers] == [(0, 0, None, None), (0, 1, 3, "p"), (0, 2, None, None), (0, 3, 4, None)]
    assert not snapshot_verdicts(parse_pages(pages)).first()["loadable"]
    fields = {r["field"]: r["objects"] for r in field_inventory(pages).collect()}
    assert fields["entity.id"] == 4 and fields["power.id"] == 2
