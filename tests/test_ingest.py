"""Typing raw lines: padded fields, short and long lines, bad numbers, and
web-log times. Every line here is made up for the tests, including the
deliberately broken ones."""

import datetime as dt

from pyspark.sql import functions as F

from shopstream.sources.access_log import parse_access_log
from shopstream.sources.landing import quarantine, route_summary, typed_feed


def _landing(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2), src, line) for i, (src, line) in enumerate(rows)],
        "seq long, arrival_ts timestamp, source string, line string",
    )


def test_padded_fields_are_trimmed_and_extra_fields_ignored(spark):
    lines = _landing(spark, [("behavior", "  7 , 8 , 9 ,  pv  , 1772409600 , extra")])
    row = typed_feed(lines, "behavior").collect()[0]
    assert (row.user_id, row.item_id, row.category_id, row.behavior) == (7, 8, 9, "pv")
    assert row.event_ts == dt.datetime(2026, 3, 2)


def test_bad_lines_go_to_quarantine(spark):
    rows = [
        ("behavior", "1,2,3,pv"),  # a field short
        ("behavior", "x1,2,3,pv,1772409600"),  # non-numeric id
        ("behavior", "1,2,3,pv,2026-03-02T00:00:00"),  # ISO text instead of epoch seconds
        ("behavior", "1,2,99999999999,pv,1772409600"),  # category overflows int
        ("behavior", ""),  # empty line
        ("nosuchfeed", "1,2,3,pv,1772409600"),  # unknown source
        ("behavior", "+1,-2,3,,1772409600"),  # signed numbers, empty behavior: good
    ]
    lines = _landing(spark, rows)
    assert [r.seq for r in typed_feed(lines, "behavior").collect()] == [6]
    assert sorted(r.seq for r in quarantine(lines).collect()) == [0, 1, 2, 3, 4, 5]
    summary = {r.source: (r.lines, r.good, r.bad) for r in route_summary(lines).collect()}
    assert summary == {"behavior": (6, 1, 5), "nosuchfeed": (1, 0, 1)}


def test_order_lines_make_empty_transaction_ids_null(spark):
    lines = _landing(spark, [("order", "5,create,,1772409600"), ("order", "5, pay , tx9 ,1772409700")])
    got = sorted((r.event_type, r.tx_id) for r in typed_feed(lines, "order").collect())
    assert got == [("create", None), ("pay", "tx9")]


def test_log_lines_parse_afternoon_hours_and_zones(spark):
    good = (
        '192.0.2.1 - - [02/Mar/2026:13:00:21 +0800] "GET /a?x=1 HTTP/1.1" 200 512 "example.test" '
        '"https://example.test/" - "Agent/1.0" "-" 198.51.100.1:80 200 0.010 0.010'
    )
    no_bytes = good.replace(" 512 ", " - ")
    garbled = good.replace("13:00:21", "1x:00:21")
    short = "192.0.2.1 - - [02/Mar/2026:13:00:21 +0800]"
    df = spark.createDataFrame([(1, good), (2, no_bytes), (3, garbled), (4, short)], "seq long, line string")
    out = {r.seq: r for r in parse_access_log(df).collect()}
    assert out[1].is_good and out[1].event_ts == dt.datetime(2026, 3, 2, 5, 0, 21)
    assert (out[1].ip, out[1].path, out[1].bytes, out[1].referer) == ("192.0.2.1", "/a?x=1", 512, "https://example.test/")
    assert out[2].is_good and out[2].bytes is None
    assert not out[3].is_good and not out[4].is_good
    assert parse_access_log(df).filter(F.col("is_good")).count() == 2


def test_bad_line_policy(spark):
    import pytest

    lines = _landing(spark, [("login", "1, 192.0.2.9 ,fail,1772409600"), ("login", "oops,,fail,1772409600")])
    assert [r.seq for r in typed_feed(lines, "login").collect()] == [0]
    kept = sorted((r.seq, r.is_good, r.line) for r in typed_feed(lines, "login", on_error="keep").collect())
    assert kept == [(0, True, "1, 192.0.2.9 ,fail,1772409600"), (1, False, "oops,,fail,1772409600")]
    with pytest.raises(Exception, match="bad login line, seq 1"):
        typed_feed(lines, "login", on_error="fail").collect()


def test_text_lines_read_as_table_and_stream(spark, scratch_dir):
    import os

    from shopstream.sources.streams import read_lines

    folder = os.path.join(scratch_dir, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("1,2,3,pv,1772409600\n  4,5,6,buy,1772409601\n")
    assert [r.value for r in read_lines(spark, folder).collect()] == ["1,2,3,pv,1772409600", "  4,5,6,buy,1772409601"]
    stream = read_lines(spark, folder, streaming=True)
    assert stream.isStreaming and stream.columns == ["value"]


def test_unparsable_log_lines_are_quarantined_with_raw_text(spark):
    from shopstream.sources.access_log import quarantined_lines

    df = spark.createDataFrame([(1, "garbage line"), (2, "")], "seq long, line string")
    assert sorted(tuple(r) for r in quarantined_lines(df).collect()) == [(1, "garbage line"), (2, "")]
