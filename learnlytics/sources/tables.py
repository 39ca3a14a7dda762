"""Platform tables read by their fixed schemas.

Every table is one Parquet dataset under a root folder, named by its logical name
(``logstore``, ``course`` ...). Reading with an explicit schema keeps types stable and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType()
DEC = T.DecimalType(10, 5)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESPONSE = T.StructType([
    T.StructField("slot", I), T.StructField("questionid", L),
    T.StructField("mark", D), T.StructField("maxmark", D),
])

SCHEMAS: dict[str, T.StructType] = {
    "logstore": _schema(
        ("id", L), ("eventname", S), ("component", S), ("action", S), ("target", S),
        ("objecttable", S), ("objectid", L), ("crud", S), ("edulevel", I), ("contextid", L),
        ("contextlevel", I), ("contextinstanceid", L), ("userid", L), ("courseid", L),
        ("relateduserid", L), ("anonymous", B), ("other", S), ("timecreated", L), ("ip", S),
        ("realuserid", L)),
    "course": _schema(
        ("id", L), ("category", L), ("idnumber", S), ("visible", B), ("fullname", S),
        ("shortname", S), ("enablecompletion", B), ("startdate", L), ("enddate", L),
        ("timecreated", L), ("timemodified", L)),
    "course_category": _schema(
        ("id", L), ("name", S), ("idnumber", S), ("parent", L), ("depth", I), ("path", S),
        ("visible", B)),
    "context": _schema(("id", L), ("contextlevel", I), ("instanceid", L), ("depth", I)),
    "role_assignment": _schema(
        ("id", L), ("roleid", L), ("contextid", L), ("userid", L), ("component", S),
        ("timemodified", L)),
    "account": _schema(
        ("id", L), ("auth", S), ("username", S), ("firstname", S), ("lastname", S), ("email", S),
        ("confirmed", B), ("deleted", B), ("suspended", B), ("timecreated", L), ("lastaccess", L),
        ("description", S), ("picture", L), ("institution", S), ("department", S), ("address", S),
        ("city", S), ("country", S), ("trackforums", B)),
    "course_module": _schema(
        ("id", L), ("course", L), ("modname", S), ("instance", L), ("name", S), ("visible", B),
        ("completion", I), ("grademax", DEC), ("gradepass", DEC), ("duedate", L), ("intro", S),
        ("timeadded", L)),
    "grade": _schema(
        ("id", L), ("itemid", L), ("userid", L), ("finalgrade", DEC), ("rawgrademax", DEC),
        ("timemodified", L), ("overridden", B)),
    "quiz_attempt": T.StructType([
        T.StructField("id", L), T.StructField("quiz", L), T.StructField("userid", L),
        T.StructField("attempt", I), T.StructField("preview", B), T.StructField("state", S),
        T.StructField("timestart", L), T.StructField("timefinish", L), T.StructField("sumgrades", D),
        T.StructField("responses", T.ArrayType(RESPONSE))]),
    "forum_post": _schema(
        ("id", L), ("discussion", L), ("parent", L), ("userid", L), ("course", L), ("forum", L),
        ("created", L), ("modified", L), ("subject", S), ("message", S), ("privatereplyto", L),
        ("attachment", B), ("wordcount", L)),
    "xapi_statement": _schema(
        ("id", L), ("received", L), ("userid", L), ("courseid", L), ("component", S), ("payload", S)),
    "activity_summary": _schema(
        ("id", L), ("course_id", L), ("activity_id", L), ("activity_type", S), ("activity_name", S),
        ("accessed_count", L), ("submission_count", L), ("attempted_count", L), ("graded_count", L),
        ("extraction_date", T.DateType())),
    "user_enrolment": _schema(
        ("id", L), ("courseid", L), ("userid", L), ("enrol", S), ("status", I), ("timecreated", L)),
    "course_upload": _schema(("id", L), ("fileid", L), ("lineno", L), ("line", S)),
    "question": _schema(("id", L), ("contextid", L), ("qtype", S), ("hidden", B), ("timecreated", L)),
    "item_comment": _schema(
        ("id", L), ("component", S), ("commentarea", S), ("itemid", L), ("contextid", L), ("userid", L), ("content", S),
        ("timecreated", L)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one platform table by its logical name and fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the platform tables under one root: ``Tables(spark, root).logstore``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
