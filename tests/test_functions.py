"""Column-expression rules checked against plain Python on small built rows."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import functions as F

from claimflow.functions import errors as E
from claimflow.functions import urls as U
from claimflow.functions.text import parse_instant, strip


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0]["r"]


def test_strip_removes_tabs_and_newlines(spark):
    assert _one(spark, strip(F.col("v")), "\t a b \n") == "a b"


def test_parse_instant_offsets_fractions_and_junk(spark):
    rows = ["2024-03-01T10:00:00Z", "2024-03-01T12:00:00.250+02:00", "2024-03-01 10:00:00",
            "not a time", None]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = [r["t"] for r in df.select(parse_instant(F.col("v")).alias("t")).collect()]
    assert got[0].isoformat() == "2024-03-01T10:00:00"
    assert got[1].isoformat() == "2024-03-01T10:00:00.250000"
    assert got[2].isoformat() == "2024-03-01T10:00:00"
    assert got[3] is None and got[4] is None


def test_url_audit_rules_in_order(spark):
    allowed = ("files.example",)
    cases = {
        "": "empty",
        "https:///nohost": "no_host",
        "ftp://files.example/a.pdf": "bad_scheme",
        "http://files.example/a.pdf": "not_https",
        "https://localhost/a.pdf": "blocked_host",
        "https://10.0.0.5/a.pdf": "private_ip",
        "https://other.example/a.pdf": "not_allowed",
        "https://files.example/a.pdf": None,
        "  HTTPS://FILES.EXAMPLE/a.pdf  ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["r"] for r in df.select("v", U.url_audit_reason(F.col("v"), allowed)
                                             .alias("r")).collect()}
    for url, want in cases.items():
        if want is None:
            assert got[url] is None, url
        else:
            assert got[url] == want, (url, got[url])


def test_redact_url_keeps_order_and_key_case(spark):
    url = "https://h.example/p?a=1&Sig=abc&b=2&X-Amz-Signature=zzz"
    out = _one(spark, U.redact_url(F.col("v")), url)
    assert out.startswith("https://h.example/p?a=1&Sig=")
    assert "abc" not in out and "zzz" not in out and "&b=2&X-Amz-Signature=" in out


def test_redact_text_cuts_long_messages(spark):
    # made-up secret for the test
    text = "password=hunter2 " + "x" * 600
    out = _one(spark, U.redact_text(F.col("v"), 500), text)
    assert "hunter2" not in out and len(out) == 500 and out.endswith("...")


def test_http_categories(spark):
    df = spark.createDataFrame([(c,) for c in (302, 401, 403, 404, 429, 500, 503, 200)], "s int")
    got = {r["s"]: (r["g"], r["l"]) for r in df.select(
        "s", E.http_general_category(F.col("s")).alias("g"),
        E.http_lookup_category(F.col("s")).alias("l")).collect()}
    assert got[401][0] == E.AUTH and got[302][0] == E.AUTH
    assert got[429][0] == E.TRANSIENT and got[503][0] == E.TRANSIENT
    assert got[404][0] == E.PERMANENT and got[403][0] == E.PERMANENT
    assert got[404][1] == E.PERMANENT and got[500][1] == E.TRANSIENT


def test_error_markers_first_rule_wins(spark):
    df = spark.createDataFrame([("TimeoutError", "read timed out"),
                                ("HTTPError", "403 Forbidden"),
                                ("ValueError", "something odd"),
                                (None, None)], "t string, m string")
    got = [r["c"] for r in df.select(E.classify_error(F.col("t"), F.col("m")).alias("c"))
           .collect()]
    assert got[0] == E.TRANSIENT and got[1] == E.PERMANENT and got[2] == E.UNKNOWN


def test_fingerprint_is_sha256_of_joined_parts(spark):
    from claimflow.plans.project_feed import parse_project_messages

    body = ('{"event_type": "PROJECT_FILE_ADDED", "project_id": 12, "ingested_at": '
            '"2024-03-02T00:00:00Z", "media_id": "77"}')
    df = spark.createDataFrame(
        [("project", 0, 1, None, None, bytearray(body.encode()), [])],
        "topic string, partition int, offset long, timestamp timestamp, key binary, "
        "value binary, headers array<struct<key:string,value:binary>>")
    df = df.withColumn("timestamp", F.lit("2024-03-02 00:00:05").cast("timestamp"))
    row = parse_project_messages(df).collect()[0]
    want = hashlib.sha256("12|PROJECT_FILE_ADDED|2024-03-02T00:00:00Z|media:77".encode())
    assert row["trace_id"] == want.hexdigest()
    assert row["project_id"] == "12" and row["reject_reason"] is None


def test_error_causes(spark):
    cases = [
        ("ValueError", "Schema mismatch on column x", E.PERMANENT),
        ("OSError", "lock timeout while committing", E.TRANSIENT),
        ("RuntimeError", "something else", E.UNKNOWN),
        ("KafkaTimeoutError", "request timed out", E.TRANSIENT),
        ("TopicAuthorizationFailedError", "", E.AUTH),
        ("JSONDecodeError", "Expecting value", E.PERMANENT),
        ("Weird", "broker went away", E.TRANSIENT),
        ("HTTPError", "401 Unauthorized", E.AUTH),
        ("HTTPError", "403 Forbidden: Request has expired", E.PERMANENT),
        ("OSError", "[Errno 13] Permission denied", E.PERMANENT),
        ("OSError", "[Errno 28] No space left on device", E.PERMANENT),
        ("OSError", "[Errno 104] Connection reset by peer", E.TRANSIENT),
    ]
    df = spark.createDataFrame(cases, "t string, m string, want string")
    got = df.select("m", "want", E.classify_error("t", "m").alias("got"), E.error_kind("m").alias("kind")).collect()
    assert [(r["m"], r["got"]) for r in got] == [(r["m"], r["want"]) for r in got]
    assert got[8]["kind"] == "expired" and got[2]["kind"] is None


def test_redact_text_forms(spark):
    # made-up secrets for the test
    text = ("Authorization: Bearer abcdef123456 for https://joe:hunter2@h.example/a?sig=s3cr3t&page=2 "
            'body {"password": "hunter3"} monkey=banana')
    out = _one(spark, U.redact_text(F.col("v"), 500), text)
    assert not any(s in out for s in ("abcdef", "hunter", "s3cr3t"))
    assert "page=2" in out and "monkey=banana" in out



def test_basic_is_a_secret_in_authorization_headers_only(spark):
    from claimflow.functions.urls import redact_text

    # made-up credentials
    lines = ["Basic validation failed", "Authorization: Basic bWFkZTp1cA==", '"authorization": "basic bWFkZTp1cA=="']
    found = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string").select("i", redact_text("t").alias("t"))
    assert [r["t"] for r in found.orderBy("i").collect()] == [
        lines[0], "Authorization: Basic [REDACTED]", '"authorization": "basic [REDACTED]"']
