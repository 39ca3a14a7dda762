"""Text jobs over posts, descriptions and profiles: plain text, tokens, n-grams, TF-IDF,
e-mail masking, keyword scans and bulk replacement.

Every document is processed whole; tokens are exploded into rows so counting is ordinary
partial aggregation, and hot tokens only cost a partial aggregate.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import new_run_dir
from learnlytics.functions import text as tx
from learnlytics.sources.tables import Tables

# Default spam terms for the keyword scan.
DEFAULT_SPAM_TERMS = ("casino", "crypto", "giveaway", "bonus", "cheap", "followers", "essays")


def extract_text(course_module: DataFrame, forum_post: DataFrame) -> DataFrame:
    intro = course_module.select(F.lit("intro").alias("source"), "id", tx.html_to_text("intro").alias("text"))
    post = forum_post.select(F.lit("post").alias("source"), "id", tx.html_to_text("message").alias("text"))
    return intro.unionByName(post)


def extract_text_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return extract_text(t.course_module, t.forum_post)


def post_tokens(forum_post: DataFrame, mode: str = "word", stop_words=None) -> DataFrame:
    """``(post_id, tokens)``: word-pattern or separator tokens of each post's text, stop words removed."""
    text = tx.decode_entities(tx.strip_tags("message"))
    toks = tx.word_tokens(text) if mode == "word" else tx.separator_tokens(text)
    return forum_post.select(F.col("id").alias("post_id"), tx.remove_words(toks, stop_words).alias("tokens"))


def forum_tokens_job(spark: SparkSession, root: str, mode: str = "word", stop_words=None) -> DataFrame:
    return post_tokens(Tables(spark, root).forum_post, mode, stop_words)


def tf_idf(docs: DataFrame, id_col: str = "post_id", tokens_col: str = "tokens") -> DataFrame:
    """Raw term count times ``log10(N / df)``, with no smoothing or normalisation.

    The vocabulary grows with the texts, so it meets the counts in a merge join and is never broadcast.
    """
    n_docs = docs.count()
    tf = docs.select(id_col, F.explode(tokens_col).alias("token")).groupBy(id_col, "token").agg(F.count("*").alias("tf"))
    df = tf.groupBy("token").agg(F.count("*").alias("df"))
    out = tf.join(df.hint("merge"), "token")
    return out.select(id_col, "token", "tf", "df",
                      (F.col("tf") * F.log10(F.lit(float(n_docs)) / F.col("df"))).alias("weight"))


def forum_tf_idf_job(spark: SparkSession, root: str, stop_words=None) -> DataFrame:
    posts = Tables(spark, root).forum_post.filter(F.col("message") != "")
    return tf_idf(post_tokens(posts, "word", stop_words))


def word_ngram_counts(docs: DataFrame, min_n: int = 1, max_n: int = 2) -> DataFrame:
    parts = [docs.select("post_id", F.lit(n).alias("n"), F.explode(tx.word_ngrams("tokens", n)).alias("ngram"))
             for n in range(min_n, max_n + 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("post_id", "ngram", "n").agg(F.count("*").alias("count")) \
        .select("post_id", "ngram", F.col("n").cast("int"), "count")


def forum_word_ngrams_job(spark: SparkSession, root: str, min_n: int = 1, max_n: int = 2) -> DataFrame:
    return word_ngram_counts(post_tokens(Tables(spark, root).forum_post), min_n, max_n)


def char_ngram_counts(docs: DataFrame, min_n: int = 1, max_n: int = 2) -> DataFrame:
    toks = docs.select("post_id", F.explode("tokens").alias("tok"))
    grams = F.flatten(F.array(*[tx.char_ngrams("tok", n) for n in range(min_n, max_n + 1)]))
    return toks.select("post_id", F.explode(grams).alias("ngram")).groupBy("post_id", "ngram") \
        .agg(F.count("*").alias("count"))


def forum_char_ngrams_job(spark: SparkSession, root: str, min_n: int = 1, max_n: int = 2) -> DataFrame:
    return char_ngram_counts(post_tokens(Tables(spark, root).forum_post), min_n, max_n)


def mask_emails_in(df: DataFrame, source: str, id_col: str, text_col: str) -> DataFrame:
    masked, n = tx.mask_emails(text_col)
    return df.select(F.lit(source).alias("source"), F.col(id_col).alias("id"), masked.alias("masked"),
                     F.coalesce(n, F.lit(0)).cast("int").alias("matches"))


def mask_emails_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mask_emails_in(t.forum_post, "post", "id", "message").unionByName(
        mask_emails_in(t.account, "profile", "id", "description"))


def keyword_scan(account: DataFrame, forum_post: DataFrame, keywords=DEFAULT_SPAM_TERMS) -> DataFrame:
    """Per author and keyword: texts (profile descriptions, post subjects and messages) containing it."""
    texts = (account.select(F.col("id").alias("userid"), F.col("description").alias("text"))
             .unionByName(forum_post.select("userid", F.col("subject").alias("text")))
             .unionByName(forum_post.select("userid", F.col("message").alias("text"))))
    kw = F.array(*[F.lit(k) for k in keywords])
    low = F.lower(F.coalesce("text", F.lit("")))
    hits = texts.select("userid", F.explode(F.filter(kw, lambda k: low.contains(F.lower(k)))).alias("keyword"))
    return hits.groupBy("userid", "keyword").agg(F.count("*").alias("hits"))


def keyword_scan_job(spark: SparkSession, root: str, keywords=DEFAULT_SPAM_TERMS) -> DataFrame:
    t = Tables(spark, root)
    return keyword_scan(t.account, t.forum_post, keywords)


# Column length limits used when shortening replaced text.
COLUMN_LIMITS = {("forum_post", "subject"): 255}
REPLACEABLE = (("forum_post", "message"), ("forum_post", "subject"), ("course_module", "intro"))


def bulk_replace(tables: dict[str, DataFrame], search: str, replacement: str, skip=(), shorten: bool = False,
                 out_dir: str | None = None) -> DataFrame:
    """Replace ``search`` (case-sensitive) in every listed text column not skipped.

    Returns one row per changed value; with ``out_dir`` the rewritten tables are written there.
    """
    changes = []
    rewritten: dict[str, DataFrame] = {}
    for table, column in REPLACEABLE:
        if column in skip or f"{table}.{column}" in skip:
            continue
        src = rewritten.get(table, tables[table])
        new = F.replace(F.col(column), F.lit(search), F.lit(replacement))
        limit = COLUMN_LIMITS.get((table, column))
        if shorten and limit:
            new = F.when(F.length(new) > limit, F.substring(new, 1, limit)).otherwise(new)
        changed = F.col(column).isNotNull() & F.col(column).contains(search)
        changes.append(src.filter(changed).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                                  "id", new.alias("new_value")))
        rewritten[table] = src.withColumn(column, F.when(changed, new).otherwise(F.col(column)))
    if out_dir:
        for table, df in rewritten.items():
            df.write.parquet(os.path.join(out_dir, table))
    out = changes[0]
    for c in changes[1:]:
        out = out.unionByName(c)
    return out


def bulk_replace_job(spark: SparkSession, root: str, search: str = "https://www.example.com",
                     replacement: str = "https://learn.example.com", skip=(), shorten: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return bulk_replace({"forum_post": t.forum_post, "course_module": t.course_module}, search, replacement, skip,
                        shorten, new_run_dir(spark, "bulk-replace"))


_TEXT_SQL = ("trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace({c}, '(?is)<(script|style)[^>]*>.*?</(script|style)\\s*>', ' ', 'g'),"
             " '(?s)<!--.*?-->', ' ', 'g'), '<[^>]*>', ' ', 'g'), '[\\s\\pZ\\x{{85}}]+', ' ', 'g'))")

EXTRACT_TEXT_SQL = f"""
SELECT 'intro' AS source, id, {_TEXT_SQL.format(c='intro')} AS text FROM course_module
UNION ALL
SELECT 'post', id, {_TEXT_SQL.format(c='message')} FROM forum_post
"""

_TOKENS_SQL = "regexp_extract_all(regexp_replace(regexp_replace(message, '(?is)<(script|style)[^>]*>.*?</(script|style)\\s*>', ' ', 'g'), '<[^>]*>', ' ', 'g'), '[\\pL\\pN_]{2,}')"

FORUM_TOKENS_SQL = f"SELECT id AS post_id, {_TOKENS_SQL} AS tokens FROM forum_post"

FORUM_TF_IDF_SQL = f"""
WITH d AS (SELECT id AS post_id, {_TOKENS_SQL} AS tokens FROM forum_post WHERE message <> ''),
n AS (SELECT count(*) AS n FROM d),
tf AS (SELECT post_id, token, count(*) AS tf FROM (SELECT post_id, unnest(tokens) AS token FROM d) GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token)
SELECT tf.post_id, tf.token, tf.tf, df.df, tf.tf * log10(n.n / df.df) AS weight FROM tf JOIN df USING (token), n
"""

FORUM_WORD_NGRAMS_SQL = f"""
WITH d AS (SELECT id AS post_id, {_TOKENS_SQL} AS t FROM forum_post),
g AS (SELECT post_id, 1 AS n, unnest(t) AS ngram FROM d
      UNION ALL
      SELECT post_id, 2 AS n, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM d WHERE len(t) >= 2)
SELECT post_id, ngram, CAST(n AS INTEGER) AS n, count(*) AS count FROM g GROUP BY ALL
"""

FORUM_CHAR_NGRAMS_SQL = f"""
WITH w AS (SELECT post_id, unnest(t) AS tok FROM (SELECT id AS post_id, {_TOKENS_SQL} AS t FROM forum_post)),
g AS (SELECT post_id, unnest(list_transform(range(1, length(tok) + 1), lambda i: substring(tok, i, 1))) AS ngram FROM w
      UNION ALL
      SELECT post_id, unnest(list_transform(range(1, length(tok)), lambda i: substring(tok, i, 2))) FROM w WHERE length(tok) >= 2)
SELECT post_id, ngram, count(*) AS count FROM g GROUP BY ALL
"""

KEYWORD_SCAN_SQL = """
WITH t AS (SELECT id AS userid, description AS text FROM account
           UNION ALL SELECT userid, subject FROM forum_post UNION ALL SELECT userid, message FROM forum_post),
k AS (SELECT unnest(['casino', 'crypto', 'giveaway', 'bonus', 'cheap', 'followers', 'essays']) AS keyword)
SELECT userid, keyword, count(*) AS hits FROM t JOIN k ON contains(lower(coalesce(text, '')), keyword) GROUP BY ALL
"""

BULK_REPLACE_SQL = """
SELECT 'forum_post' AS table_name, 'message' AS column_name, id,
  replace(message, 'https://www.example.com', 'https://learn.example.com') AS new_value
FROM forum_post WHERE contains(message, 'https://www.example.com')
UNION ALL
SELECT 'forum_post', 'subject', id, replace(subject, 'https://www.example.com', 'https://learn.example.com')
FROM forum_post WHERE contains(subject, 'https://www.example.com')
UNION ALL
SELECT 'course_module', 'intro', id, replace(intro, 'https://www.example.com', 'https://learn.example.com')
FROM course_module WHERE contains(intro, 'https://www.example.com')
"""
