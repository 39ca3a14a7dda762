import json
import os
import tempfile

from learnlytics.sources.xapi import validate_statements

# Statements made up for the test: one valid, and one breaking each rule.
VALID = {"id": "s1", "actor": {"name": "Ana"}, "verb": {"id": "http://example.org/verbs/answered"},
         "object": {"id": "http://example.org/act/1", "definition": {"interactionType": "choice"}},
         "attachments": [{"usageType": "u", "display": {"en": "d"}, "contentType": "text/plain", "length": 12,
                          "sha2": "ab"}]}


def _case(**changes):
    d = json.loads(json.dumps(VALID))
    for k, v in changes.items():
        if v is None:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    (1, json.dumps(VALID), []),
    (2, '{"id": "s2", "actor": {"name": "x"', ["not_json_object"]),
    (3, "[1, 2]", ["not_json_object"]),
    (4, _case(actor=None), ["missing_actor"]),
    (5, _case(verb={"display": {}}), ["missing_verb_id"]),
    (6, _case(object=None), ["missing_object"]),
    (7, _case(actor={"objectType": "Robot", "name": "r"}), ["invalid_actor_type"]),
    (8, _case(object={"objectType": "Place"}), ["invalid_object_type"]),
    (9, _case(object={"definition": {"interactionType": "essay"}}), ["invalid_interaction_type"]),
    (10, _case(attachments=[{"usageType": "u", "display": {}, "contentType": "c", "length": "12", "sha2": "x"}]),
     ["invalid_attachment"]),
    (13, _case(attachments=[{"usageType": "u", "display": {"length": 3}, "contentType": "c", "sha2": "x"}]), ["invalid_attachment"]),
    (11, _case(actor={"objectType": "Group"}, attachments=[{"usageType": "u"}]), ["invalid_attachment"]),
    (12, _case(actor=None, object={"objectType": "Agent", "definition": {"interactionType": "bad"}}),
     ["missing_actor", "invalid_interaction_type"]),
]


def test_every_rule_is_named(spark):
    df = spark.createDataFrame([(i, p) for i, p, _ in CASES], "id long, payload string")
    got = {r.id: (r.valid, list(r.reasons)) for r in validate_statements(df).collect()}
    for i, _, want in CASES:
        assert got[i] == (not want, want), i


def test_stream_gives_the_batch_result(spark):
    folder = tempfile.mkdtemp(prefix="xapi-")
    df = spark.createDataFrame([(i, p) for i, p, _ in CASES], "id long, payload string")
    df.write.mode("overwrite").parquet(os.path.join(folder, "in"))
    stream = spark.readStream.schema("id long, payload string").parquet(os.path.join(folder, "in"))
    q = (validate_statements(stream).writeStream.format("parquet").option("path", os.path.join(folder, "out"))
         .option("checkpointLocation", os.path.join(folder, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted((r.id, r.valid, tuple(r.reasons)) for r in spark.read.parquet(os.path.join(folder, "out")).collect())
    batch = sorted((r.id, r.valid, tuple(r.reasons)) for r in validate_statements(df).collect())
    assert streamed == batch
