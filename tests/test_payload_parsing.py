"""Decoding of landed NAV scripts and catalog chunks, including damaged inputs.

All payload texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from fundlake.sources import catalog as catalog_src
from fundlake.sources import payloads as pl

HEADER = "/** * 测试数据 * @type {arry} *//*"


def script(header="2015-01-14 09:00:00", unit=None, acc=None, bom=False) -> str:
    unit = unit if unit is not None else '[{"x":1420387200000,"y":1.0,"tag":""},{"x":1420473600000,"y":1.1,"tag":""}]'
    acc = acc if acc is not None else "[[1420387200000,null],[1420473600000,1.1]]"
    text = (
        f'{HEADER}{header}*/var ishb=false;var fundName = "made up";var Data_netWorthTrend = {unit};'
        f"/*累计净值走势*/var Data_ACWorthTrend = {acc};/*累计收益率走势*/var other = 1;"
    )
    return ("﻿" + text) if bom else text


def decode(spark, texts):
    rows = [(i, f"landing/nav/20150114/00000{i}.js", dt.datetime(2015, 1, 14, 1, 0), 200, t) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, "fetch_id bigint, path string, fetched_at timestamp, status int, payload string")
    return pl.parse(pl.scan(raw))


def reasons(spark, texts):
    return [r.reason for r in decode(spark, texts).orderBy("fetch_id").collect()]


def test_good_payload_and_its_points(spark):
    parsed = decode(spark, [script(), script(bom=True)])
    v = parsed.orderBy("fetch_id").collect()
    assert [r.reason for r in v] == [None, None]
    assert [r.as_of for r in v] == [dt.date(2015, 1, 14)] * 2
    pts = pl.aligned_points(parsed).where("fetch_id = 0").orderBy("pos").collect()
    assert [(p.date, p.unit_nav, p.acc_nav) for p in pts] == [(dt.date(2015, 1, 5), 1.0, None), (dt.date(2015, 1, 6), 1.1, 1.1)]
    assert pts[0].fund == "000000"


def test_reject_reasons_in_order(spark):
    texts = [
        None,
        "   \n",
        "<html><body>error page</body></html>",
        script(header="undefined"),
        script(header="2015-02-30 09:00:00"),
        script(unit="[]"),
        script(unit='[{"x":1.5,"y":1.0}]'),
        script(unit='[{"x":1,"y":"1.0"}]'),
        script(unit='[{"x":1,"y":null}]'),
        script(unit='[{"x":1,"y":1.0}'),
        script(acc="[]"),
        script(acc="[[1,1.0],[2]]"),
        script(acc='[[1,"1.0"]]'),
        script(acc="[[1,1.0],[2,1.1"),
    ]
    assert reasons(spark, texts) == [
        "missing_payload",
        "missing_payload",
        "bad_header",
        "bad_header",
        "bad_header",
        "bad_unit_series",
        "bad_unit_series",
        "bad_unit_series",
        "bad_unit_series",
        "bad_unit_series",
        "bad_acc_series",
        "bad_acc_series",
        "bad_acc_series",
        "bad_acc_series",
    ]


def test_series_of_different_lengths_align_by_position(spark):
    short = script(acc="[[1420387200000,1.0]]")
    long = script(acc="[[1,1.0],[2,1.1],[3,1.2]]")
    parsed = decode(spark, [short, long])
    pts = {(p.fetch_id, p.pos): p.acc_nav for p in pl.aligned_points(parsed).collect()}
    assert pts == {(0, 0): 1.0, (0, 1): None, (1, 0): 1.0, (1, 1): 1.1}


def test_round_trip_of_rendered_series(spark):
    nav = [(1420387200000 + 86400000 * i, round(1 + i / 100, 4), None if i % 3 == 0 else round(1 + i / 90, 4)) for i in range(50)]
    unit = json.dumps([{"x": x, "y": y, "tag": ""} for x, y, _ in nav], separators=(",", ":"))
    acc = json.dumps([[x, a] for x, _, a in nav], separators=(",", ":"))
    parsed = decode(spark, [script(unit=unit, acc=acc)])
    pts = pl.aligned_points(parsed).orderBy("pos").collect()
    assert [(p.unit_nav, p.acc_nav) for p in pts] == [(y, a) for _, y, a in nav]
    assert pts[-1].date == dt.date(2015, 1, 5) + dt.timedelta(days=49)


def chunks(spark, payloads):
    rows = [(i, dt.datetime(2026, 12, 31, 22, 0), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "chunk_id bigint, fetched_at timestamp, payload string")


def test_catalog_chunk_parsing(spark):
    body = '[["000001","A","甲成长","混合型-偏股","A"],["000002","B",null,"QDII","B"],"junk",["000003"]]'
    out = catalog_src.parse(chunks(spark, [f"var r = {body};\n", "not a chunk", f"  var r = {body};"])).orderBy("chunk_id", "pos").collect()
    assert [(r.chunk_id, r.pos, r.fund, r.name, r.label) for r in out] == [
        (0, 0, "000001", "甲成长", "混合型-偏股"),
        (0, 1, "000002", None, "QDII"),
        (0, 2, None, None, None),
        (0, 3, "000003", None, None),
        (2, 0, "000001", "甲成长", "混合型-偏股"),
        (2, 1, "000002", None, "QDII"),
        (2, 2, None, None, None),
        (2, 3, "000003", None, None),
    ]


def test_series_must_be_one_json_array(spark):
    unit = '[{"x":1420387200000,"y":1.0}]'
    bad_units = [f"{unit} junk", f"{unit}] junk", f"{unit}],[{unit}", f"{unit},{unit}", '{"x":1420387200000,"y":1.0}', unit.replace("1.0", "NaN"), unit.replace("1.0", '"NaN"'), unit.replace('"', "'")]
    assert reasons(spark, [script(unit=text) for text in bad_units]) == [pl.BAD_UNIT_SERIES] * len(bad_units)
    bad_accs = ["[[1,1.0]] junk", "[[1,1.0]]] junk", "[[1,1.0]],[[1,1.0]", '[[1,"NaN"]]', '[[1,"1.0"]]', "[[1,true]]", "[[1,[1.0]]]", "[[1]]", "[[1,1.0],3]"]
    assert reasons(spark, [script(acc=text) for text in bad_accs]) == [pl.BAD_ACC_SERIES] * len(bad_accs)


def test_times_of_accumulated_values_may_be_anything(spark):
    parsed = decode(spark, [script(acc='[["2015-01-05",1.0],[{"a":1},null],[null,3]]')])
    assert parsed.select("reason").first().reason is None
    assert [row.acc_nav for row in pl.acc_points(parsed).orderBy("pos").collect()] == [1.0, None, 3.0]


def test_times_outside_the_calendar_have_no_date(spark):
    parsed = decode(spark, [script(unit='[{"x":1420387200000000000,"y":1.0},{"x":9223372036854775807,"y":1.0},{"x":1420387200000,"y":1.0}]')])
    assert [row.date for row in pl.aligned_points(parsed).orderBy("pos").collect()] == [None, None, dt.date(2015, 1, 5)]


def test_catalog_chunks_with_more_than_one_value_or_text_records(spark):
    chunks = ['var r = [["1","a","b","c"]]; var s = [1];', 'var r = [["1","a","b","c"]]] junk;', 'var r = [["1","a","b","c"]] junk;', 'var r = ["[1,2,3,4]",["2","a","b","c"],null];']
    rows = [(i, dt.datetime(2015, 1, 1), text) for i, text in enumerate(chunks)]
    found = catalog_src.parse(spark.createDataFrame(rows, "chunk_id long, fetched_at timestamp, payload string")).orderBy("pos").collect()
    assert [(row.chunk_id, row.pos, row.fund, row.name, row.label) for row in found] == [(3, 0, None, None, None), (3, 1, "2", "b", "c"), (3, 2, None, None, None)]
