"""Shares in a report when events are delivered twice and roles are assigned twice."""

import pytest

from learnlytics.plans.catalog import course_role_activity
from learnlytics.sources.tables import SCHEMAS


def test_share_counts_each_event_once_per_role(spark):
    def rows(name, *given):
        return spark.createDataFrame([tuple(g.get(c) for c in SCHEMAS[name].names) for g in given], SCHEMAS[name])

    def event(number, user, anonymous):
        return {"id": number, "courseid": 3, "userid": user, "crud": "r", "edulevel": 2, "timecreated": 1_710_000_000, "anonymous": anonymous}

    tables = {
        "logstore": rows("logstore", event(1, 7, True), event(1, 7, True), event(2, 7, False), event(3, 7, False), event(4, 7, False), event(5, 8, True)),
        "course": rows("course", {"id": 3, "shortname": "M1"}), "context": rows("context", {"id": 50, "contextlevel": 50, "instanceid": 3}),
        "role_assignment": rows("role_assignment", *[{"id": k, "roleid": role, "contextid": 50, "userid": 7} for k, role in enumerate((5, 5, 4))]),
        "account": rows("account", {"id": 7, "country": "DE"}, {"id": 8, "country": ""}),
    }
    found = {r.roleid: r for r in course_role_activity(tables).collect()}
    assert {role: r.events for role, r in found.items()} == {0: 1, 4: 4, 5: 4}
    share = {role: float(str(r.anonymous_share).rstrip("%")) for role, r in found.items()}
    assert share == {0: pytest.approx(100), 4: pytest.approx(25), 5: pytest.approx(25)}
