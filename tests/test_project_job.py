"""Outcomes and written rows of project events, on made-up events and documents."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from claimflow.operators.upsert import read_current
from claimflow.plans import project_job
from claimflow.plans.project_job import ProjectJob
from claimflow.sources.messages import LOG_SCHEMA
from claimflow.streaming.project_stream import ProjectTables

T0 = datetime(2024, 3, 1)
LINKING = "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL"


@pytest.fixture
def root(spark, scratch):
    events = [("PROJECT_CREATED", 1, {}), (LINKING, 2, {}), ("POLICYHOLDER_JOINED", 2, {}), (LINKING, 3, {}),
              ("POLICYHOLDER_INVITED", 1, {}), ("CUSTOM_TASK_ASSIGNED", 1, {"taskAssignmentId": 7}), ("OTHER", 1, {})]
    log = [("project", 0, i, T0 + timedelta(hours=i), None, bytearray(json.dumps(
        {"eventType": t, "projectId": p, "ingestedAt": T0.isoformat(), **more}).encode()), [])
        for i, (t, p, more) in enumerate(events)]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{scratch}/project_messages.parquet")
    project = {"project": {"projectId": 1, "projectNumber": "P-1", "customerInformation": {
        "firstName": "Made", "lastName": "Up", "emails": [{"emailAddress": "made.up@example.com"}]}}}
    task = {"assignmentId": 7, "projectId": 1, "customTask": {"taskId": 70, "name": "Kitchen"}}
    docs = {"project_docs": ("project_id", [(1, 200, json.dumps(project)), (2, 404, None)]),
            "task_docs": ("assignment_id", [(7, 200, json.dumps(task))]),
            "media_docs": ("project_id", []), "video_docs": ("project_id", [])}
    for name, (key, rows) in docs.items():
        spark.createDataFrame([(k, T0, s, b) for k, s, b in rows], f"{key} long, fetched_at timestamp, "
                              "http_status int, body string").write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_failed_links_are_kept_without_a_project_document(spark, root):
    job = ProjectJob(spark, root)
    outcomes = {(r["event_type"], r["project_key"]): r["outcome"] for r in job.outcomes.collect()}
    assert outcomes[LINKING, 2] == outcomes[LINKING, 3] == "succeeded"
    assert outcomes["POLICYHOLDER_JOINED", 2] == "failed_permanent" and outcomes["OTHER", 1] == "skipped"
    assert job.write_tables(f"{root}/out").where("error is not null").count() == 0
    projects = {r["project_id"]: r for r in read_current(spark, f"{root}/out/projects").collect()}
    assert set(projects) == {1, 2, 3} and projects[2]["linking_failed"] and projects[2]["project_number"] is None
    assert projects[2]["policyholder_joined_at"] is None and projects[1]["created_at"] is not None


def test_handlers_report_the_rows_of_their_own_events(spark, root):
    found = {r["handler"]: r for r in ProjectJob(spark, root).summary().collect()}
    assert (found["project"]["events"], found["project"]["projects_rows"], found["project"]["contacts_rows"]) == (1, 1, 1)
    assert (found["project_update"]["events"], found["project_update"]["projects_rows"]) == (4, 3)
    assert found["task"]["tasks_rows"] == found["task"]["task_templates_rows"] == 1
    assert [found[h]["lookups"] for h in ("project", "project_update", "task", "skipped")] == [1, 2, 2, 0]


def test_a_micro_batch_judges_its_events_once(spark, root, monkeypatch):
    judged = []
    judge = project_job.event_outcomes
    monkeypatch.setattr(project_job, "event_outcomes", lambda *args: judged.append(1) or judge(*args))
    ProjectTables(root, f"{root}/out")(spark.read.parquet(f"{root}/project_messages.parquet"), 0)
    assert len(judged) == 1
    rows = {table: read_current(spark, f"{root}/out/{table}").count() for table in ("projects", "tasks", "task_templates")}
    assert rows == {"projects": 3, "tasks": 1, "task_templates": 1}


def test_part_of_a_job_keeps_to_its_projects(spark, root):
    part = ProjectJob(spark, root).of_projects(spark.createDataFrame([("1",)], "project_id string"))
    assert [r["project_key"] for r in part.outcomes.collect()] == [1] * 4
    assert [r["project_id"] for r in part.entity_rows()["projects"].collect()] == [1]
