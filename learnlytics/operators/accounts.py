"""Account and participant selection: audiences, stale accounts, rosters and their filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import ADMIN_USER_ID, GUEST_USER_ID, LEVEL_COURSE, REPORT_AS_OF, SITE_COURSE_ID
from learnlytics.functions.columns import blank, full_name, recency_label
from learnlytics.operators.ordering import with_positions
from learnlytics.operators.roles import course_contexts
from learnlytics.sources.tables import Tables

BUSY_COURSE_ID = 2
BUSY_COURSE_CONTEXT = 101


def stale_accounts(account: DataFrame, as_of: int, hours: int = 168) -> DataFrame:
    """Accounts due for removal, with the reason.

    'unconfirmed': never confirmed and created before the cutoff. 'incomplete': confirmed,
    last seen before the cutoff, and missing a first name, last name or e-mail (the guest and
    administrator are exempt).
    """
    cutoff = as_of - hours * 3600
    live = account.filter(~F.col("deleted"))
    unconfirmed = (~F.col("confirmed")) & (F.col("timecreated") > 0) & (F.col("timecreated") < cutoff)
    incomplete = (F.col("confirmed") & (F.col("lastaccess") > 0) & (F.col("lastaccess") < cutoff)
                  & (blank("firstname") | blank("lastname") | blank("email"))
                  & ~F.col("id").isin(GUEST_USER_ID, ADMIN_USER_ID))
    reason = F.when(unconfirmed, "unconfirmed").when(incomplete, "incomplete")
    return live.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def stale_accounts_job(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF, hours: int = 168) -> DataFrame:
    return stale_accounts(Tables(spark, root).account, as_of, hours)


def select_audience(account: DataFrame, kind: str = "all", admins=(ADMIN_USER_ID,)) -> DataFrame:
    """All real users (not suspended, deleted or the guest), or the administrators list."""
    if kind == "all":
        return account.filter(~F.col("suspended") & ~F.col("deleted") & (F.col("id") != GUEST_USER_ID)).select("id")
    if kind == "admins":
        return account.filter(F.col("id").isin(list(admins))).select("id")
    raise ValueError(f"unknown audience {kind!r}")


def select_audience_job(spark: SparkSession, root: str, kind: str = "all") -> DataFrame:
    return select_audience(Tables(spark, root).account, kind)


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Membership filter; an empty or absent list keeps every row."""
    if not values:
        return df
    return df.filter(F.col(col).isin(list(values)))


def filter_boolean(df: DataFrame, col: str, mode: str = "any") -> DataFrame:
    """'any' keeps all rows, 'checked' keeps true, 'not_checked' keeps false."""
    if mode == "any":
        return df
    if mode == "checked":
        return df.filter(F.col(col))
    if mode == "not_checked":
        return df.filter(~F.col(col))
    raise ValueError(mode)


def filter_text(df: DataFrame, col: str, op: str, value: str = "") -> DataFrame:
    """Case-insensitive text tests; NULL counts as empty."""
    c = F.lower(F.coalesce(F.col(col), F.lit("")))
    v = F.lit(value.lower())
    tests = {"contains": c.contains(v), "not_contains": ~c.contains(v), "equals": c == v,
             "starts_with": c.startswith(v), "ends_with": c.endswith(v), "empty": c == "", "not_empty": c != ""}
    return df.filter(tests[op])


_COMPARISONS = {">": "gt", "gt": "gt", ">=": "ge", "ge": "ge", "<": "lt", "lt": "lt", "<=": "le", "le": "le",
                "=": "eq", "==": "eq", "===": "eq", "eq": "eq", "!=": "ne", "<>": "ne", "!==": "ne", "ne": "ne"}


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Comparison by operator name or symbol; an unknown operator is an error."""
    try:
        kind = _COMPARISONS[op]
    except KeyError:
        raise ValueError(f"unknown operator {op!r}") from None
    c, v = F.col(col), F.lit(value)
    return df.filter({"gt": c > v, "ge": c >= v, "lt": c < v, "le": c <= v, "eq": c == v, "ne": c != v}[kind])


def filter_date_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Keep ``start <= col < end``; either bound is optional."""
    if start is not None:
        df = df.filter(F.col(col) >= start)
    if end is not None:
        df = df.filter(F.col(col) < end)
    return df


def course_participants(role_assignment: DataFrame, context: DataFrame, course_id: int) -> DataFrame:
    """Distinct ``(userid, roleid)`` assigned in one course's context."""
    ctx = course_contexts(context).filter(F.col("courseid") == course_id)
    return role_assignment.select("contextid", "userid", "roleid").join(ctx, "contextid") \
        .select("userid", "roleid").distinct()


def filter_participants(account: DataFrame, role_assignment: DataFrame, context: DataFrame, course_id: int,
                        roles=None, countries=None, keywords=None, status: str | None = None,
                        last_access_before: int | None = None, last_access_after: int | None = None) -> DataFrame:
    """Participants of a course matching the filters: OR within a filter, AND across filters."""
    parts = course_participants(role_assignment, context, course_id)
    users = parts.select("userid").distinct()
    if roles:
        users = users.join(parts.filter(F.col("roleid").isin(list(roles))).select("userid"), "userid", "left_semi")
    acc = account.select(F.col("id").alias("userid"), "firstname", "lastname", "email", "username",
                         "country", "suspended", "lastaccess")
    acc = filter_in(acc, "country", countries)
    if keywords:
        cond = None
        for kw in keywords:
            k = F.lit(kw.lower())
            c = (F.lower(F.coalesce("firstname", F.lit(""))).contains(k) | F.lower(F.coalesce("lastname", F.lit(""))).contains(k)
                 | F.lower(F.coalesce("email", F.lit(""))).contains(k) | F.lower(F.coalesce("username", F.lit(""))).contains(k))
            cond = c if cond is None else cond | c
        acc = acc.filter(cond)
    if status == "active":
        acc = acc.filter(~F.col("suspended"))
    elif status == "suspended":
        acc = acc.filter(F.col("suspended"))
    if last_access_before is not None:
        acc = acc.filter(F.col("lastaccess") < last_access_before)
    if last_access_after is not None:
        acc = acc.filter(F.col("lastaccess") >= last_access_after)
    return users.join(acc.select("userid"), "userid", "left_semi")


def filter_participants_job(spark: SparkSession, root: str, course_id: int = BUSY_COURSE_ID,
                            roles=(5,), status: str | None = "active", keywords=None) -> DataFrame:
    t = Tables(spark, root)
    return filter_participants(t.account, t.role_assignment, t.context, course_id, roles=roles,
                               status=status, keywords=keywords)


def course_enrolments(role_assignment: DataFrame, context: DataFrame) -> DataFrame:
    """Role assignments in course contexts other than the front page: ``(courseid, userid)``."""
    ctx = course_contexts(context).filter(F.col("courseid") != SITE_COURSE_ID)
    return role_assignment.select("contextid", "userid").join(ctx, "contextid").select("courseid", "userid")


def users_by_enrolment(account: DataFrame, role_assignment: DataFrame, context: DataFrame,
                       enrolled: bool = True) -> DataFrame:
    """Accounts with (or without) any enrolment; with no enrolment at all, no rows in either mode."""
    enrol = course_enrolments(role_assignment, context).select("userid")
    if enrol.isEmpty():
        return account.select("id").limit(0)
    how = "left_semi" if enrolled else "left_anti"
    return account.select("id").join(enrol, account["id"] == enrol["userid"], how)


def users_by_enrolment_job(spark: SparkSession, root: str, enrolled: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return users_by_enrolment(t.account, t.role_assignment, t.context, enrolled)


def users_without_role(account: DataFrame, role_assignment: DataFrame, contextid: int, roleid: int) -> DataFrame:
    """Live accounts (not the guest) without the role in the context: candidates to assign."""
    held = role_assignment.filter((F.col("contextid") == contextid) & (F.col("roleid") == roleid)).select("userid")
    acc = account.filter(~F.col("deleted") & (F.col("id") != GUEST_USER_ID)).select("id")
    return acc.join(held, acc["id"] == held["userid"], "left_anti")


def users_without_role_job(spark: SparkSession, root: str, contextid: int = BUSY_COURSE_CONTEXT,
                           roleid: int = 4) -> DataFrame:
    t = Tables(spark, root)
    return users_without_role(t.account, t.role_assignment, contextid, roleid)


def last_access_labels(account: DataFrame, as_of: int) -> DataFrame:
    """Seconds since last access and a readable label; never-seen accounts get NULL."""
    s = (F.lit(as_of) - F.col("lastaccess")).cast("long")
    return account.select("id", s.alias("seconds"),
                          F.when(F.col("lastaccess") == 0, F.lit(None)).otherwise(recency_label(s)).alias("label"))


def last_access_labels_job(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return last_access_labels(Tables(spark, root).account, as_of)


def paginate_participants(account: DataFrame, role_assignment: DataFrame, context: DataFrame, course_id: int,
                          page: int = 0, size: int = 50, text: str | None = None) -> DataFrame:
    """One page of a course roster ordered by last name, first name and id, with counts."""
    users = course_participants(role_assignment, context, course_id).select("userid").distinct()
    roster = account.select(F.col("id").alias("userid"), "firstname", "lastname").join(users, "userid")
    total = roster.count()
    filtered = roster
    if text:
        filtered = roster.filter(F.lower(full_name("firstname", "lastname")).contains(text.lower()))
    n_filtered = filtered.count() if text else total
    ranked = with_positions(filtered.withColumn("_ln", F.coalesce("lastname", F.lit("")))
                            .withColumn("_fn", F.coalesce("firstname", F.lit(""))),
                            ["_ln", "_fn", "userid"], name="_pos")
    lo = page * size
    out = ranked.filter((F.col("_pos") > lo) & (F.col("_pos") <= lo + size))
    return out.select((F.col("_pos") - 1).cast("long").alias("position"), "userid", "firstname", "lastname",
                      F.lit(total).cast("long").alias("total"), F.lit(n_filtered).cast("long").alias("filtered"))


def paginate_participants_job(spark: SparkSession, root: str, course_id: int = BUSY_COURSE_ID,
                              page: int = 0, size: int = 50, text: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return paginate_participants(t.account, t.role_assignment, t.context, course_id, page, size, text)


# DuckDB statements of the same results.
STALE_ACCOUNTS_SQL = f"""
SELECT id, CASE WHEN NOT confirmed AND timecreated > 0 AND timecreated < {REPORT_AS_OF - 168 * 3600}
  THEN 'unconfirmed' ELSE 'incomplete' END AS reason
FROM account
WHERE NOT deleted AND (
  (NOT confirmed AND timecreated > 0 AND timecreated < {REPORT_AS_OF - 168 * 3600})
  OR (confirmed AND lastaccess > 0 AND lastaccess < {REPORT_AS_OF - 168 * 3600}
      AND (coalesce(trim(firstname), '') = '' OR coalesce(trim(lastname), '') = ''
           OR coalesce(trim(email), '') = '') AND id NOT IN (1, 2)))
"""

SELECT_AUDIENCE_SQL = "SELECT id FROM account WHERE NOT suspended AND NOT deleted AND id <> 1"

FILTER_PARTICIPANTS_SQL = """
SELECT DISTINCT ra.userid FROM role_assignment ra
JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 AND c.instanceid = 2
JOIN account a ON a.id = ra.userid
WHERE ra.roleid = 5 AND NOT a.suspended
"""

USERS_BY_ENROLMENT_SQL = """
SELECT id FROM account WHERE id IN (
  SELECT ra.userid FROM role_assignment ra
  JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 AND c.instanceid <> 1)
"""

USERS_WITHOUT_ROLE_SQL = """
SELECT id FROM account a WHERE NOT deleted AND id <> 1 AND NOT EXISTS (
  SELECT 1 FROM role_assignment ra WHERE ra.userid = a.id AND ra.contextid = 101 AND ra.roleid = 4)
"""

LAST_ACCESS_LABELS_SQL = f"""
SELECT id, {REPORT_AS_OF} - lastaccess AS seconds,
  CASE WHEN lastaccess = 0 THEN NULL
    WHEN {REPORT_AS_OF} - lastaccess < 60 THEN 'now'
    WHEN {REPORT_AS_OF} - lastaccess < 7200 THEN CAST(({REPORT_AS_OF} - lastaccess) // 60 AS VARCHAR) || ' mins'
    ELSE CAST(({REPORT_AS_OF} - lastaccess) // 3600 AS VARCHAR) || ' hours' END AS label
FROM account
"""

PAGINATE_PARTICIPANTS_SQL = """
WITH r AS (
  SELECT DISTINCT a.id AS userid, a.firstname, a.lastname FROM role_assignment ra
  JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 AND c.instanceid = 2
  JOIN account a ON a.id = ra.userid),
o AS (SELECT *, row_number() OVER (ORDER BY coalesce(lastname, '') COLLATE "C",
        coalesce(firstname, '') COLLATE "C", userid) - 1 AS position, count(*) OVER () AS total FROM r)
SELECT position, userid, firstname, lastname, total, total AS filtered FROM o WHERE position < 50
"""


def enrich_with_user(df: DataFrame, account: DataFrame, key: str = "userid", prefix: str = "user_") -> DataFrame:
    """Left lookup of a user's names and e-mail under ``prefix``; rows without a user survive."""
    names = account.select(F.col("id").alias(key), F.col("firstname").alias(f"{prefix}firstname"),
                           F.col("lastname").alias(f"{prefix}lastname"), F.col("email").alias(f"{prefix}email"))
    return df.join(names, key, "left")
