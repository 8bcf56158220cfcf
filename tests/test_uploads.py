"""The upload-line parser on hand-made lines, one per rule."""

from __future__ import annotations

import datetime as dt

from florum.sources.uploads import HEADER, parse_upload_lines

# Made-up upload lines for the test, covering every parsing rule.
LINES = [
    ("a.csv", 1, "﻿" + HEADER),
    ("a.csv", 2, "1,10,5.1,3.5,1.4,0.2,Genus-alpha,2021-03-04 05:06:07"),
    ("a.csv", 2, "1,10,5.1,3.5,1.4,0.2,Genus-alpha,2021-03-04 05:06:07"),
    ("a.csv", 3, "  2 , 11 ,4.9,3.0,1.4,0.2, genus-alpha ,2021-03-04 05:06:08\r"),
    ("a.csv", 4, "3,12,,3.0,1.4,0.2,Genus-alpha,2021-03-04 05:06:09"),
    ("a.csv", 5, "4,13,NA,3.0,1.4,0.2,Genus-alpha,2021-03-04 05:06:09"),
    ("a.csv", 6, "5,14,5.1cm,3.0,1.4,0.2,Genus-alpha,2021-03-04 05:06:09"),
    ("a.csv", 7, "6,15,5.1,3.0,1.4,0.2,Genus-alpha"),
    ("a.csv", 8, "7,16,5.1,3.0,1.4,0.2,Genus-alpha,2021-03-04 05:06:09,extra"),
    ("a.csv", 9, "   "),
    ("a.csv", 10, ""),
    ("a.csv", 11, HEADER),
    ("a.csv", 12, "8,17,5.1,3.0,1.4,0.2,Genus-alpha,2021-03-04"),
    ("a.csv", 13, "9,18,5.1,3.0,1.4,0.2,,2021-03-04 05:06:09"),
    ("a.csv", 14, "x,19,5.1,3.0,1.4,0.2,Genus-alpha,2021-03-04 05:06:09"),
    ("a.csv", 15, "10,20,5.1,3.0,1.4,0.2,Genus-alpha,2021-02-30 05:06:09"),
    ("b.csv", 2, "11,,5.1,3.0,1.4,0.2,Genus-alpha,2021-03-04 05:06:09"),
]


def test_parser_rules(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    parsed, quarantine = parse_upload_lines(lines)
    good = {(r["file_name"], r["line_no"]): r for r in parsed.collect()}
    assert sorted(good) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 13)]
    assert good[("a.csv", 3)]["species"] == "genus-alpha"
    assert good[("a.csv", 3)]["specimen_id"] == 2 and good[("a.csv", 3)]["site_id"] == 11
    assert good[("a.csv", 4)]["sepal_length"] is None
    assert good[("a.csv", 13)]["species"] is None
    assert good[("a.csv", 2)]["measured_at"] == dt.datetime(2021, 3, 4, 5, 6, 7)
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert reasons == {
        ("a.csv", 5): "bad_measurement", ("a.csv", 6): "bad_measurement",
        ("a.csv", 7): "field_count", ("a.csv", 8): "field_count",
        ("a.csv", 12): "bad_measured_at", ("a.csv", 14): "bad_specimen_id",
        ("a.csv", 15): "bad_measured_at", ("b.csv", 2): "bad_site_id"}
    assert parsed.schema["measured_at"].dataType.typeName() == "timestamp_ntz"
