"""JSON document jobs on made-up broker records with odd shapes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tributary.plans import traffic

# Documents below are made up for these tests.
USER_DOCS = [
    '{"id":1,"name":"A","birthday":"2001-02-03 00:00:00","data":{"userInfo":{"userCode":"U1","phoneNumber":"1"},'
    '"orderInfo":{"date":"20260302","time":"01:02:03"}},"tags":[3,"vip",{"lvl":2},[],null,true],"updatedAt":1000}',
    '{"id":"2","name":null,"birthday":"2001-02-30 00:00:00","data":{},"updatedAt":2000,"$ref":"x"}',
    '{"id":"x3","data":{"userInfo":{}},"dataUserInfo":"old","tags":[]}',
    '{"id":4,"data":"text","name":" padded "}',
    '{"id":5,"name":"truncated"',
    '[1,2]',
]
AD_DOCS = [
    '{"adid":"ad_1","biz_day":20260302,"event_timestamp":1772409600000,"params":{"slot":"s","device":{"os":"ios"},"items":[1,2]}}',
    '{"adid":7,"biz_day":20260302,"event_timestamp":1772409600001,"params":{}}',
    '{"biz_day":20260302,"event_timestamp":1772409600002,"params":"p"}',
]
LINES = [
    "'0005','01','C1','02','2026-03-02 00:00:01','9','120'",
    " '0005', '01', 'C1' ,'02','2026-03-02 00:00:05','9','' ",
    "'0006','01','00000000','02','2026-03-02 00:00:09','9','50'",
    "'0006','01','C2','02'",
    "",
    "   ",
    "'0007','01','C2','02','2026-03-02 00:00:09','9','1500','extra'",
]


@pytest.fixture()
def log_root(spark, scratch):
    ts = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for i, d in enumerate(USER_DOCS):
        rows.append(("user_profile", 0, i, ts + dt.timedelta(seconds=i), b"k", d.encode(), None))
    rows.append(("user_profile", 0, 100, ts, b"k", USER_DOCS[0].encode(), None))  # a retried copy
    rows.append(("user_profile", 0, 101, ts, None, None, None))
    for i, d in enumerate(AD_DOCS):
        rows.append(("ad_event", 0, i, ts, None, d.encode(), None))
    for i, line in enumerate(LINES):
        rows.append(("monitor_flow", 1, i, ts + dt.timedelta(seconds=i), b"C1", line.encode(), []))
    rows.append(("monitor_flow", 1, 99, ts, None, None, None))
    schema = ("topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
              "headers array<struct<key:string,value:binary>>")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/broker_log.parquet")
    return scratch


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_camera_lines(spark, log_root):
    split = {r["offset"]: (r["branch"], r["speed"]) for r in traffic.speed_split(spark, log_root).collect()}
    assert split[0] == ("main", 120) and split[1] == ("side", None) and split[99] == ("side", None)
    assert split[6] == ("main", 1500)
    kept = {r["offset"] for r in traffic.speed_outliers(spark, log_root).collect()}
    assert kept == {0, 2}
    reasons = {r["offset"]: r["reason"] for r in traffic.speed_quarantine(spark, log_root).collect()}
    assert reasons == {1: "bad speed", 3: "short", 4: "empty", 5: "empty", 6: "over 1000", 99: "empty"}
    ex = {r["offset"]: r["line"] for r in traffic.extract(spark, log_root).collect()}
    assert ex == {0: "0005\tC1\t2026-03-02 00:00:01\t120", 1: "0005\tC1\t2026-03-02 00:00:05\t",
                  6: "0007\tC2\t2026-03-02 00:00:09\t1500"}
