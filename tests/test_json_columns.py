"""Columns found in JSON text."""

from __future__ import annotations

from tablewright.operators.publish import Warehouse
from tablewright.plans.event_columns import store_event_columns


def test_columns_follow_the_data_and_unreadable_text_is_kept(spark, tmp_path):
    props = [None, "", "{", "[1]", "7", "{}", '{"n": 1, "x": 1.5, "yes": true, "t": "a", "mixed": 1, "deep": {"a": [1]}, "Value": "v", "none": null}',
             '{"N": 2, "x": 3, "yes": null, "t": "", "mixed": "b", "deep": [2], "value": "w"}']
    events = spark.createDataFrame(list(enumerate(props)), "event_id int, props string").selectExpr("event_id", "0.5D as value", "props")
    wh = Warehouse(spark, f"{tmp_path}/wh")
    table = store_event_columns(wh, events)
    assert dict(table.dtypes) == {"event_id": "int", "value": "double", "N": "bigint", "props_Value": "string", "deep": "string", "mixed": "string",
                                  "none": "string", "t": "string", "x": "double", "yes": "boolean"}
    rows = {r["event_id"]: r for r in table.collect()}
    assert len(rows) == len(props) and all(v is None for i in range(6) for v in rows[i][2:])
    assert rows[6].asDict() == {"event_id": 6, "value": 0.5, "N": 1, "props_Value": "v", "deep": '{"a":[1]}', "mixed": "1", "none": None, "t": "a", "x": 1.5, "yes": True}
    assert (rows[7]["N"], rows[7]["x"], rows[7]["yes"], rows[7]["deep"], rows[7]["props_Value"]) == (2, 3.0, None, "[2]", "w")
    assert sorted(r["event_id"] for r in wh.read("events_unreadable").collect()) == [1, 2, 3, 4]
