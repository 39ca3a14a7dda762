import pytest
from pyspark.sql import Row

from learnlytics.functions import text as tx
from learnlytics.operators import text as txt
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (txt.extract_text_job, txt.EXTRACT_TEXT_SQL),
    (txt.forum_tokens_job, txt.FORUM_TOKENS_SQL),
    (txt.forum_tf_idf_job, txt.FORUM_TF_IDF_SQL),
    (txt.forum_word_ngrams_job, txt.FORUM_WORD_NGRAMS_SQL),
    (txt.forum_char_ngrams_job, txt.FORUM_CHAR_NGRAMS_SQL),
    (txt.keyword_scan_job, txt.KEYWORD_SCAN_SQL),
    (txt.bulk_replace_job, txt.BULK_REPLACE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_mask_emails(spark):
    # Addresses below are made up for the test.
    df = spark.createDataFrame([
        Row(id=1, t='<p>write to ann.b@mail.example.org</p>'),
        Row(id=2, t='<a href="mailto:help@x.example.edu">mail</a> or bob@site.example.com now'),
        Row(id=3, t='not an address: a@b.toolong and x@y.c'),
        Row(id=4, t=None)])
    masked, n = tx.mask_emails("t")
    got = {r.id: (r.m, r.n) for r in df.select("id", masked.alias("m"), n.alias("n")).collect()}
    assert got[1] == ("<p>write to [email hidden]</p>", 1)
    assert got[2] == ('<a href="[email hidden]">mail</a> or [email hidden] now', 2)
    assert got[3] == ("not an address: a@b.toolong and x@y.c", 0)
    assert got[4] == (None, None)


def test_tokens_keep_case_and_unicode(spark):
    df = spark.createDataFrame([Row(id=1, message="<p>Żółw a b2 Ünï_x</p> tail end")])
    toks = txt.post_tokens(df).collect()[0].tokens
    assert toks == ["Żółw", "b2", "Ünï_x", "tail", "end"]
    ws = txt.post_tokens(df, mode="whitespace", stop_words=["a"]).collect()[0].tokens
    assert ws == ["Żółw", "b2", "Ünï_x", "tail", "end"]


def test_ngrams(spark):
    df = spark.createDataFrame([Row(post_id=1, tokens=["ab", "cd", "ab"])])
    w = {(r.ngram, r.n): r["count"] for r in txt.word_ngram_counts(df).collect()}
    assert w == {("ab", 1): 2, ("cd", 1): 1, ("ab cd", 2): 1, ("cd ab", 2): 1}
    c = {r.ngram: r["count"] for r in txt.char_ngram_counts(df).collect()}
    assert c == {"a": 2, "b": 2, "c": 1, "d": 1, "ab": 2, "cd": 1}


def test_tf_idf_broadcasts_no_vocabulary(spark, capsys):
    got = txt.tf_idf(spark.sql("SELECT * FROM VALUES (1, array('ab', 'cd', 'ab')), (2, array('ab')) AS docs(post_id, tokens)"))
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(r.post_id, r.token): (r.tf, r.df) for r in got.collect()} == {(1, "ab"): (2, 2), (1, "cd"): (1, 1), (2, "ab"): (1, 2)}
