"""Submission pivot, partner payload helpers and response classification on built rows."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from claimflow.plans import submissions as S

ANSWERS = ("assignment_id bigint, group_pos int, question_pos int, group_name string, "
           "question_text string, control_id string, answer_type string, text_value string, "
           "number_value double, number_text string, option_value string, bool_value boolean, "
           "media_ids array<bigint>, topic string")


def _answers(spark, rows):
    full = []
    for r in rows:
        a, gp, qp, g, q, t, val = r
        text = val if t == "text" else None
        num = val if t == "number" else None
        opt = val if t == "option" else None
        b = None
        if t == "option":
            low = val.lower().strip()
            b = True if low == "yes" or low.startswith("yes,") else (
                False if low in ("no", "not available") or low.startswith("there is no")
                else None)
        media = val if t == "image" else None
        full.append((a, gp, qp, g, q, f"c{gp}{qp}", t, text, num,
                     None if num is None else str(num), opt, b, media, "General"))
    return spark.createDataFrame(full, ANSWERS)


def test_pivot_last_answer_wins_and_types(spark):
    rows = [
        (1, 0, 0, "Cabinet Damage", "Linear feet of lower cabinets", "number", 12.7),
        (1, 1, 0, "Replacement", "Are replacement parts available?", "option", "Yes"),
        (1, 1, 1, "Cabinet Damage ", " ARE UPPER CABINETS DAMAGED?", "option", "No"),
        (1, 2, 0, "Cabinet Damage", "Are lower cabinets damaged?", "option", "yes, both"),
        (1, 3, 0, "Replacement", "Damage description", "text", "water"),
        # a repeated question: the later one wins even though it is empty
        (1, 4, 0, "Replacement", "Damage description", "text", None),
        (2, 0, 0, "Countertops", "Countertop length", "text", "3.5"),
        (2, 0, 1, "Countertops", "unmapped question", "text", "ignored"),
        (2, 0, 2, "Cabinet Damage", "Cabinet material", "option", "Oak"),
    ]
    wide = {r["assignment_id"]: r for r in S.pivot_answers(_answers(spark, rows)).collect()}
    one, two = wide[1], wide[2]
    assert one["lower_cabinets_feet"] == 12.7 and one["parts_available"] == "yes"
    assert one["upper_cabinets_damaged"] is False and one["lower_cabinets_damaged"] is True
    assert one["damage_description"] is None
    assert two["countertop_feet"] == 3.5 and two["cabinet_material"] == "Oak"
    assert two["lower_cabinets_damaged"] is None


def test_raw_answers_json_groups_in_form_order(spark):
    rows = [(1, 0, 0, "B", "q1", "text", "x"), (1, 1, 0, "A", "q2", "number", 2.5),
            (1, 2, 0, "B", "q3", "image", [5, 6])]
    raw = json.loads(S.raw_answers_json(_answers(spark, rows)).collect()[0]["raw_data"])
    assert list(raw) == ["B", "A"]
    assert [i["q"] for i in raw["B"]] == ["q1", "q3"]
    assert raw["B"][1]["a"] == [5, 6] and raw["A"][0]["a"] == 2.5


def test_payload_helpers(spark):
    df = spark.createDataFrame([("Water damage under sink", "+1 (555) 123-4567"),
                                ("one two three four five six seven eight nine ten", "5551234"),
                                (None, None)], "d string, p string")
    got = df.select(S._pad_words(F.col("d")).alias("d"),
                    S._digits_phone(F.col("p")).alias("p")).collect()
    assert got[0]["d"].split() == ["Water", "damage", "under", "sink"] * 3
    assert got[0]["p"] == "5551234567"
    assert got[1]["d"] == "one two three four five six seven eight nine ten"
    assert got[1]["p"] == "5551234"
    assert got[2]["d"] == "" and got[2]["p"] == ""
    yn = spark.createDataFrame([("Yes",), ("no",), (None,), ("TRUE",)], "v string").select(
        S._yes_no(F.col("v")).alias("v")).collect()
    assert [r["v"] for r in yn] == ["yes", "no", "No", "yes"]
    halves = spark.createDataFrame([(2.5,), (3.5,), (None,)], "lf double").select(
        S._whole("lf").alias("v")).collect()
    assert [r["v"] for r in halves] == [2, 4, None]


def test_classify_submissions(spark):
    # made-up partner responses for the test
    rows = [(201, "{}", False), (409, "Record ALREADY EXISTS", False), (200, None, True),
            (400, "bad", False), (None, None, False)]
    df = spark.createDataFrame(rows, "http_status int, body string, disconnected boolean")
    got = [(r["stream"], r["reason"]) for r in S.classify_submissions(df).collect()]
    assert got == [("success", "accepted"), ("success", "duplicate"),
                   ("success", "disconnected_after_accept"), ("error", "http_400"),
                   ("error", "no_response")]


def test_submission_rows_on_stored_tables(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    table = S.form_submissions_table(spark, root)
    assert table.columns == S.SUBMISSION_COLUMNS
    rows = table.collect()
    assert len({r["assignment_id"] for r in rows}) == len(rows)
    answered = [r for r in rows if r["status"] == "COMPLETED" and r["raw_data"]]
    assert answered
    # Each column holds the last answer to its question, if that is of the column's type.
    for row in answered:
        groups = json.loads(row["raw_data"])
        for column, kind, group, question in S.QUESTIONS:
            given = [i["a"] for i in groups.get(group, []) if i["q"].lower() == question.lower()]
            last = given[-1] if given else None
            if kind == "boolean":
                assert row[column] == (last if isinstance(last, bool) else None), (column, last)
            elif kind == "string":
                assert (row[column] is None) == (last is None), (column, last)
            elif isinstance(last, float) or last is None:
                assert row[column] == last, (column, last)


def test_payloads_on_stored_tables(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = S.partner_payloads(spark, root).collect()
    assert rows and any(r["payload"]["damage"]["description"] for r in rows)
    assert all(len(r["payload"]["damage"]["description"].split()) != 1 for r in rows)
