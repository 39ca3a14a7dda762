"""Standard reports over the log and the forums: activity outline, participation, periodic
statistics, forum summary, unread posts, question inventory and a tag cloud.

Every report reduces the log to its own key (module, user and module, period and user) before
any join, so the shuffle carries partial aggregates and never log rows multiplied by rosters.
Grids that must show zeros (participation) are built from the roster and the module list of
each course and filled by a left join at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import LEVEL_COURSE, LEVEL_MODULE, LEVEL_SYSTEM, REPORT_AS_OF, ROLE_STUDENT
from learnlytics.functions.columns import SECONDS_PER_DAY, utc_date
from learnlytics.operators.roles import course_roles, course_roster
from learnlytics.sources.tables import Tables

WHITESPACE = r"[ \t\n\r\f]+"
TAG = r"<[^>]*>"


def _module_events(log: DataFrame) -> DataFrame:
    return log.filter(F.col("contextlevel") == LEVEL_MODULE).dropDuplicates(["id"])


# ---------------------------------------------------------------- activity outline

def activity_outline(course_module: DataFrame, log: DataFrame, start: int | None = None,
                     end: int | None = None) -> DataFrame:
    """Per module: views and distinct viewers (user 0 excluded) in ``[start, end)``, zeros included."""
    v = log.filter((F.col("contextlevel") == LEVEL_MODULE) & (F.col("action") == "viewed"))
    if start is not None:
        v = v.filter(F.col("timecreated") >= start)
    if end is not None:
        v = v.filter(F.col("timecreated") < end)
    counts = (v.select("id", F.col("contextinstanceid").alias("module_id"), "userid", "timecreated")
              .distinct()
              .groupBy("module_id")
              .agg(F.count("*").alias("views"),
                   F.count_distinct(F.when(F.col("userid") != 0, F.col("userid"))).alias("distinct_users"),
                   F.max("timecreated").alias("last_view")))
    modules = course_module.select(F.col("id").alias("module_id"), "course", "modname")
    return (modules.join(counts, "module_id", "left")
            .select("module_id", "course", "modname",
                    F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                    F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
                    "last_view"))


def activity_outline_job(spark: SparkSession, root: str, start: int | None = None, end: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return activity_outline(t.course_module, t.logstore, start, end)


# ---------------------------------------------------------------- participation

def participation(role_assignment: DataFrame, context: DataFrame, course_module: DataFrame, log: DataFrame,
                  roleid: int = ROLE_STUDENT) -> DataFrame:
    """Per roster user and module of their course: reads (views) and writes (posts), zeros included.

    The roster-by-module grid is joined on the course; a course holding a large share of the
    roster is a skewed key that adaptive execution splits across tasks.
    """
    counts = (_module_events(log)
              .groupBy("userid", F.col("contextinstanceid").alias("module_id"))
              .agg(F.count_if(F.col("crud") == "r").alias("views"),
                   F.count_if(F.col("crud").isin("c", "u")).alias("posts")))
    roster = course_roster(role_assignment, context, [roleid])
    modules = course_module.select(F.col("course").alias("courseid"), F.col("id").alias("module_id"))
    grid = roster.join(modules, "courseid")
    return (grid.join(counts, ["userid", "module_id"], "left")
            .select("courseid", "userid", "module_id",
                    F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                    F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def participation_job(spark: SparkSession, root: str, roleid: int = ROLE_STUDENT) -> DataFrame:
    t = Tables(spark, root)
    return participation(t.role_assignment, t.context, t.course_module, t.logstore, roleid)


# ---------------------------------------------------------------- periodic statistics

def period_start(ts, grain: str):
    """First UTC date of the day, week (Monday) or month holding an epoch-seconds time."""
    d = utc_date(ts)
    if grain == "day":
        return d
    if grain == "week":
        return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain!r}")


def periodic_stats(log: DataFrame, role_assignment: DataFrame, context: DataFrame, grain: str = "day") -> DataFrame:
    """Reads and writes per period, course, user and the user's role in the course (0 for none)."""
    per = (log.filter(F.col("courseid") > 1).dropDuplicates(["id"])
           .groupBy(period_start("timecreated", grain).alias("period_start"), "courseid", "userid")
           .agg(F.count_if(F.col("crud") == "r").alias("reads"),
                F.count_if(F.col("crud") != "r").alias("writes")))
    roles = course_roles(role_assignment, context)
    return (per.join(roles, ["courseid", "userid"], "left")
            .select("period_start", "courseid", "userid", F.coalesce("roleid", F.lit(0)).cast("long").alias("roleid"),
                    F.col("reads").cast("long"), F.col("writes").cast("long")))


def periodic_stats_job(spark: SparkSession, root: str, grain: str = "week") -> DataFrame:
    t = Tables(spark, root)
    return periodic_stats(t.logstore, t.role_assignment, t.context, grain)


# ---------------------------------------------------------------- forum summary

def forum_summary(forum_post: DataFrame, log: DataFrame, include_private: bool = True) -> DataFrame:
    """Per forum and user: posts by kind, words, characters, views, first and last post."""
    posts = forum_post.filter(F.col("message") != "")
    if not include_private:
        posts = posts.filter(F.col("privatereplyto") == 0)
    text = F.regexp_replace("message", TAG, "")
    words = F.size(F.filter(F.split(text, WHITESPACE), lambda w: w != ""))
    by_post = (posts.groupBy("forum", "userid")
               .agg(F.count_if(F.col("parent") == 0).alias("discussions"),
                    F.count_if(F.col("parent") != 0).alias("replies"),
                    F.count_if("attachment").alias("attachments"),
                    F.sum(F.coalesce(F.col("wordcount"), words.cast("long"))).alias("words"),
                    F.sum(F.char_length(text)).alias("characters"),
                    F.min("created").alias("first_post"), F.max("created").alias("last_post")))
    views = (log.filter((F.col("contextlevel") == LEVEL_MODULE) & (F.col("component") == "mod_forum")
                        & (F.col("action") == "viewed"))
             .select("id", "contextinstanceid", "userid").distinct()
             .groupBy(F.col("contextinstanceid").alias("forum"), "userid").agg(F.count("*").alias("views")))
    zero = F.lit(0)
    return (by_post.join(views, ["forum", "userid"], "full")
            .select("forum", "userid",
                    *[F.coalesce(c, zero).cast("long").alias(c)
                      for c in ("discussions", "replies", "attachments", "views", "words", "characters")],
                    "first_post", "last_post"))


def forum_summary_job(spark: SparkSession, root: str, include_private: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return forum_summary(t.forum_post, t.logstore, include_private)


# ---------------------------------------------------------------- unread posts

def read_receipts_from_replies(forum_post: DataFrame) -> DataFrame:
    """Read receipts implied by replying: a user who posts in a discussion has read every post
    of it created before their post. Rows ``(userid, post_id)``.

    The join is on the discussion, the posts of one discussion being the only pairs compared.
    """
    own = forum_post.select("discussion", F.col("userid").alias("reader"), F.col("created").alias("at"))
    first_reply = own.groupBy("discussion", "reader").agg(F.max("at").alias("at"))
    posts = forum_post.select("discussion", F.col("id").alias("post_id"), "created")
    return (posts.join(first_reply, "discussion")
            .filter(F.col("created") < F.col("at"))
            .select(F.col("reader").alias("userid"), "post_id").distinct())


def unread_posts(forum_post: DataFrame, receipts: DataFrame, role_assignment: DataFrame, context: DataFrame,
                 account: DataFrame, as_of: int, old_days: int = 14) -> DataFrame:
    """Per enrolled user and forum of their course: posts they may read, have not read, and that
    were last modified on or after the age limit. Own posts count as read.

    Computed as counts, never as user-by-post pairs: recent visible posts per forum, minus the
    user's own recent posts, plus private replies to the user, minus the user's receipts.
    """
    cutoff = as_of - old_days * SECONDS_PER_DAY
    recent = forum_post.filter((F.col("modified") >= cutoff) & (F.col("message") != ""))
    public = recent.filter(F.col("privatereplyto") == 0)
    per_forum = public.groupBy("course", "forum").agg(F.count("*").alias("public_posts"))
    own = public.groupBy("forum", "userid").agg(F.count("*").alias("own_posts"))
    private = (recent.filter((F.col("privatereplyto") != 0) & (F.col("privatereplyto") != F.col("userid")))
               .groupBy("forum", F.col("privatereplyto").alias("userid")).agg(F.count("*").alias("private_posts")))
    visible = recent.select(F.col("id").alias("post_id"), "forum", F.col("userid").alias("author"), "privatereplyto")
    read = (receipts.join(visible, "post_id")
            .filter((F.col("author") != F.col("userid"))
                    & ((F.col("privatereplyto") == 0) | (F.col("privatereplyto") == F.col("userid"))))
            .groupBy("forum", "userid").agg(F.count("*").alias("read_posts")))
    users = account.filter(~F.col("deleted") & ~F.col("suspended")).select(F.col("id").alias("userid"))
    roster = (course_roster(role_assignment, context, [ROLE_STUDENT, 4, 3]).join(users, "userid", "left_semi")
              .withColumnRenamed("courseid", "course"))
    grid = roster.join(per_forum, "course")
    z = F.lit(0)
    out = (grid.join(own, ["forum", "userid"], "left").join(private, ["forum", "userid"], "left")
           .join(read, ["forum", "userid"], "left")
           .select("userid", "course", "forum",
                   (F.col("public_posts") - F.coalesce("own_posts", z) + F.coalesce("private_posts", z)
                    - F.coalesce("read_posts", z)).cast("long").alias("unread")))
    return out.filter(F.col("unread") > 0)


def unread_posts_job(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF, old_days: int = 60) -> DataFrame:
    t = Tables(spark, root)
    posts = t.forum_post
    return unread_posts(posts, read_receipts_from_replies(posts), t.role_assignment, t.context, t.account,
                        as_of, old_days)


# ---------------------------------------------------------------- question inventory

def question_bank(quiz_attempt: DataFrame, context: DataFrame) -> DataFrame:
    """Questions known from quiz responses, with the module context that uses them.

    A question is visible when some finished attempt has a graded response to it, and hidden
    when it only ever appears unanswered. Its type is ``graded`` when marks are over 1 point,
    else ``truefalse``; the data carry no explicit question type.
    """
    responses = (quiz_attempt.select("quiz", F.explode("responses").alias("r"), "state")
                 .select("quiz", F.col("r.questionid").alias("questionid"), F.col("r.mark").alias("mark"),
                         F.col("r.maxmark").alias("maxmark"), "state"))
    per_q = (responses.groupBy("quiz", "questionid")
             .agg(F.bool_or((F.col("state") == "finished") & F.col("mark").isNotNull()).alias("visible"),
                  F.max("maxmark").alias("maxmark")))
    ctx = context.filter(F.col("contextlevel") == LEVEL_MODULE).select(F.col("id").alias("contextid"),
                                                                        F.col("instanceid").alias("quiz"))
    return (per_q.join(ctx, "quiz", "left")
            .withColumn("qtype", F.when(F.col("maxmark") > 1, F.lit("graded")).otherwise(F.lit("truefalse"))))


def question_inventory(questions: DataFrame, qtype: str | None = None) -> DataFrame:
    """Per context: total, visible and hidden questions, optionally of one type."""
    q = questions if qtype is None else questions.filter(F.col("qtype") == qtype)
    return (q.groupBy("contextid")
            .agg(F.count("*").alias("total"), F.count_if("visible").alias("visible"),
                 F.count_if(~F.col("visible")).alias("hidden")))


def question_inventory_job(spark: SparkSession, root: str, qtype: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return question_inventory(question_bank(t.quiz_attempt, t.context), qtype)


# ---------------------------------------------------------------- tag cloud

def subject_tags(forum_post: DataFrame, course: DataFrame, course_module: DataFrame, min_length: int = 1) -> DataFrame:
    """Tag instances: each post of a course with forums is tagged with the words of its subject
    (letters only, ``min_length`` or longer, lower-cased), in the collection of the course's
    category. Rows ``(collection, tag, item)``.
    """
    posts = forum_post.select(F.col("id").alias("item"), "course", "subject")
    pattern = F.lit(r"\p{L}{%d,}" % min_length)
    tags = posts.select("item", "course", F.explode(F.regexp_extract_all("subject", pattern, 0)).alias("tag"))
    forums = course_module.filter(F.col("modname") == "forum").select(F.col("course")).distinct()
    cats = course.select(F.col("id").alias("course"), F.col("category").alias("collection"))
    return (tags.join(forums, "course", "left_semi").join(cats, "course")
            .select("collection", F.lower("tag").alias("tag"), "item"))


def tag_cloud(instances: DataFrame, tags: DataFrame | None = None, collection: int | None = None) -> DataFrame:
    """Tags in use in a collection (or every collection) with their usage counts.

    ``tags``, when given, is the tag list ``(collection, tag)``; tags without instances are left out.
    """
    inst = instances if collection is None else instances.filter(F.col("collection") == collection)
    counts = inst.groupBy("collection", "tag").agg(F.count_distinct("item").alias("uses"))
    if tags is not None:
        counts = counts.join(tags.select("collection", "tag"), ["collection", "tag"], "left_semi")
    return counts.select("collection", "tag", F.col("uses").cast("long"))


def tag_cloud_job(spark: SparkSession, root: str, collection: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return tag_cloud(subject_tags(t.forum_post, t.course, t.course_module), collection=collection)


# ---------------------------------------------------------------- related counts

def related_counts(items: DataFrame, related: DataFrame, item_key: str, related_key: str,
                   time_col: str) -> DataFrame:
    """Per item: the number of related rows and the time of the last one (0 and NULL when none).

    One grouped aggregate joined back to the items, instead of a query per item.
    """
    agg = related.groupBy(F.col(related_key).alias(item_key)).agg(F.count("*").alias("related"),
                                                                   F.max(time_col).alias("last_related"))
    return (items.join(agg, item_key, "left")
            .withColumn("related", F.coalesce("related", F.lit(0)).cast("long")))


def post_reply_counts(forum_post: DataFrame) -> DataFrame:
    """Per forum post: its direct replies and the time of the latest one."""
    items = forum_post.select(F.col("id").alias("post_id"), "forum", "discussion")
    replies = forum_post.filter(F.col("parent") != 0).select("parent", "created")
    out = related_counts(items, replies, "post_id", "parent", "created")
    return out.select("post_id", "forum", "discussion", F.col("related").alias("replies"),
                      F.col("last_related").alias("last_reply"))


def post_reply_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return post_reply_counts(Tables(spark, root).forum_post)


def question_usage(question: DataFrame, item_comment: DataFrame, context: DataFrame, quiz_attempt: DataFrame) -> DataFrame:
    """Per question of the bank: the comments on it, and when a quiz attempt last contained it.

    Comments and attempts are counted apart and then joined, so neither multiplies the other.
    """
    system = context.filter(F.col("contextlevel") == LEVEL_SYSTEM).select(F.col("id").alias("contextid"))
    comments = (item_comment.filter((F.col("component") == "qbank_comment") & (F.col("commentarea") == "question"))
                .join(system, "contextid", "left_semi").select("itemid", "timecreated"))
    used = (quiz_attempt.select("timestart", F.explode(F.array_distinct("responses.questionid")).alias("questionid"))
            .groupBy("questionid").agg(F.max("timestart").alias("last_used")))
    counted = related_counts(question.select(F.col("id").alias("questionid")), comments, "questionid", "itemid", "timecreated")
    return counted.join(used, "questionid", "left").select("questionid", F.col("related").alias("comments"), "last_used")


def question_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return question_usage(t.question, t.item_comment, t.context, t.quiz_attempt)


QUESTION_USAGE_SQL = """
WITH c AS (SELECT itemid, count(*) AS n FROM item_comment WHERE component = 'qbank_comment' AND commentarea = 'question'
             AND contextid IN (SELECT id FROM context WHERE contextlevel = 10) GROUP BY itemid),
u AS (SELECT r.questionid, max(timestart) AS t FROM (SELECT timestart, unnest(responses) AS r FROM quiz_attempt) GROUP BY ALL)
SELECT q.id AS questionid, coalesce(c.n, 0) AS comments, u.t AS last_used
FROM question q LEFT JOIN c ON c.itemid = q.id LEFT JOIN u ON u.questionid = q.id
"""


# ---------------------------------------------------------------- statements of the fixed reports

POST_REPLY_COUNTS_SQL = """
SELECT p.id AS post_id, p.forum, p.discussion, count(r.id) AS replies, max(r.created) AS last_reply
FROM forum_post p LEFT JOIN forum_post r ON r.parent = p.id
GROUP BY p.id, p.forum, p.discussion
"""


ACTIVITY_OUTLINE_SQL = """
WITH v AS (SELECT DISTINCT id, contextinstanceid AS module_id, userid, timecreated FROM logstore
           WHERE contextlevel = 70 AND action = 'viewed'),
c AS (SELECT module_id, count(*) AS views, count(DISTINCT userid) FILTER (WHERE userid <> 0) AS distinct_users,
             max(timecreated) AS last_view FROM v GROUP BY module_id)
SELECT m.id AS module_id, m.course, m.modname, coalesce(c.views, 0) AS views,
       coalesce(c.distinct_users, 0) AS distinct_users, c.last_view
FROM course_module m LEFT JOIN c ON c.module_id = m.id
"""

PARTICIPATION_SQL = """
WITH roster AS (SELECT DISTINCT c.instanceid AS courseid, ra.userid FROM role_assignment ra
                JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 WHERE ra.roleid = 5),
ev AS (SELECT DISTINCT id, userid, contextinstanceid, crud FROM logstore WHERE contextlevel = 70),
cnt AS (SELECT userid, contextinstanceid AS module_id, count(*) FILTER (WHERE crud = 'r') AS views,
               count(*) FILTER (WHERE crud IN ('c', 'u')) AS posts FROM ev GROUP BY 1, 2)
SELECT r.courseid, r.userid, m.id AS module_id, coalesce(cnt.views, 0) AS views, coalesce(cnt.posts, 0) AS posts
FROM roster r JOIN course_module m ON m.course = r.courseid
LEFT JOIN cnt ON cnt.userid = r.userid AND cnt.module_id = m.id
"""

PERIODIC_STATS_SQL = """
WITH ev AS (SELECT DISTINCT id, courseid, userid, crud, timecreated FROM logstore WHERE courseid > 1),
per AS (SELECT CAST(date_trunc('week', CAST(to_timestamp(floor(timecreated / 86400) * 86400) AS DATE)) AS DATE)
               AS period_start, courseid, userid,
               count(*) FILTER (WHERE crud = 'r') AS reads, count(*) FILTER (WHERE crud <> 'r') AS writes
        FROM ev GROUP BY 1, 2, 3),
roles AS (SELECT DISTINCT c.instanceid AS courseid, ra.userid, ra.roleid FROM role_assignment ra
          JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50)
SELECT per.period_start, per.courseid, per.userid, coalesce(roles.roleid, 0) AS roleid, per.reads, per.writes
FROM per LEFT JOIN roles ON roles.courseid = per.courseid AND roles.userid = per.userid
"""

FORUM_SUMMARY_SQL = """
WITH p AS (SELECT *, regexp_replace(message, '<[^>]*>', '', 'g') AS txt FROM forum_post WHERE message <> ''),
bp AS (SELECT forum, userid, count(*) FILTER (WHERE parent = 0) AS discussions,
              count(*) FILTER (WHERE parent <> 0) AS replies, count(*) FILTER (WHERE attachment) AS attachments,
              sum(coalesce(wordcount, len(list_filter(regexp_split_to_array(txt, '[ \\t\\n\\r\\f]+'), lambda x: x <> ''))))
                AS words,
              sum(length(txt)) AS characters, min(created) AS first_post, max(created) AS last_post
       FROM p GROUP BY forum, userid),
v AS (SELECT contextinstanceid AS forum, userid, count(DISTINCT id) AS views FROM logstore
      WHERE contextlevel = 70 AND component = 'mod_forum' AND action = 'viewed' GROUP BY 1, 2)
SELECT coalesce(bp.forum, v.forum) AS forum, coalesce(bp.userid, v.userid) AS userid,
       coalesce(discussions, 0) AS discussions, coalesce(replies, 0) AS replies,
       coalesce(attachments, 0) AS attachments, coalesce(views, 0) AS views, coalesce(words, 0) AS words,
       coalesce(characters, 0) AS characters, first_post, last_post
FROM bp FULL JOIN v ON v.forum = bp.forum AND v.userid = bp.userid
"""
