"""Daily community metrics: code hosting, forum, chat and the aligned overview.

Landed API records arrive as one table per service. Each metric table is a
single aggregate over its records keyed by the UTC day written in the
record, so the plan is: pruned scan -> projection -> partial aggregate ->
one shuffle by day. Hot keys (one repository, one author, one channel) are
combined map-side by the partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import (
    date_lit, day_of_text, day_start_instant, epoch_day, epoch_text_day, instant_lit, month_start,
    parse_instant,
)
from civicpulse.functions.numeric import int_text
from civicpulse.operators.aggregates import align_metrics, metric_table
from civicpulse.operators.ordered import gauge_on_latest_day
from civicpulse.sources.sinks import publish_table
from civicpulse.sources.tables import read_table, shared_dir

AS_OF = "2023-01-01"

CODE_COLUMNS = ["timestamp", "num_members", "num_repos", "num_forks", "num_contribs", "num_commits", "num_pr"]
FORUM_COLUMNS = [
    "timestamp", "num_registered_users", "num_active_users", "num_pageviewes", "num_topics",
    "num_posts", "num_likes", "num_reads",
]
CHAT_COLUMNS = ["timestamp", "num_registered_users", "num_channels", "num_messages", "num_replies"]

# ---------------------------------------------------------------- code hosting

def _author() -> Column:
    return F.col("commit.author.name")


def _is_commit() -> Column:
    return F.col("endpoint") == "commits"


def _is_pr() -> Column:
    """An issue record that is a pull request."""
    return (F.col("endpoint") == "issues") & F.col("pull_request").isNotNull()


def with_record_day(records: DataFrame) -> DataFrame:
    """Add ``day``: the date written in a record's time text (author date for commits)."""
    text = F.when(_is_commit(), F.col("commit.author.date")).otherwise(F.col("created_at"))
    return records.withColumn("day", day_of_text(text))


def _counted_code(records: DataFrame, as_of: str) -> DataFrame:
    """Records that create a day: repos, forks, commits and pull-request issues before ``as_of``."""
    return with_record_day(records).where(_counted_predicate(as_of))


def _code_metrics() -> dict[str, Column]:
    return {
        "num_repos": F.count_if(F.col("endpoint") == "repos"),
        "num_forks": F.count_if(F.col("endpoint") == "forks"),
        "num_contribs": F.count_distinct(F.when(_is_commit(), _author())),
        "num_commits": F.count_if(_is_commit()),
        "num_pr": F.count_if(_is_pr()),
    }


def _daily_with_gauge(records: DataFrame, counted: Column) -> DataFrame:
    """Daily metrics of the ``counted`` records plus the member gauge, from one scan.

    Member records join the same aggregate under a null day, where they are
    counted; :func:`gauge_on_latest_day` moves that count to the latest day.
    """
    members = F.col("endpoint") == "members"
    rows = with_record_day(records).where(counted | members).withColumn(
        "day", F.when(counted, F.col("day"))
    )
    metrics = {**_code_metrics(), "num_members": F.count_if(members)}
    keyed = metric_table(rows, F.col("day").alias("timestamp"), metrics)
    return gauge_on_latest_day(keyed, "timestamp", "num_members").select(*CODE_COLUMNS)


def _counted_predicate(as_of: str) -> Column:
    return (
        F.col("day").isNotNull()
        & (F.col("day") < date_lit(as_of))
        & (F.col("endpoint").isin("repos", "forks", "commits") | _is_pr())
    )


def code_activity(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Closed-day code-hosting metrics with the member gauge on the latest day.

    Days on or after ``as_of`` are open or future and dropped; plain issues
    and member records create no day. Records landed twice count twice.
    """
    return _daily_with_gauge(records, _counted_predicate(as_of))


def code_changes_since(records: DataFrame, since: str, as_of: str = AS_OF) -> DataFrame:
    """:func:`code_activity` over the records an incremental run would fetch.

    Repos, forks and pull requests count from the instant ``since`` on;
    commits count when the midnight starting their day is after ``since``.
    """
    since_ts = instant_lit(since)
    instant_ok = F.coalesce(parse_instant(F.col("created_at")) >= since_ts, F.lit(False))
    commit_ok = F.coalesce(day_start_instant(F.col("day")) > since_ts, F.lit(False))
    counted = (
        F.col("day").isNotNull()
        & (F.col("day") < date_lit(as_of))
        & (
            (F.col("endpoint").isin("repos", "forks") & instant_ok)
            | (_is_pr() & instant_ok)
            | (_is_commit() & commit_ok)
        )
    )
    return _daily_with_gauge(records, counted)


def code_activity_by_repo(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per repository and day: commits, distinct contributors, pull requests, forks."""
    counted = _counted_code(records, as_of).where(F.col("endpoint") != "repos")
    return metric_table(
        counted,
        ["repo", F.col("day").alias("timestamp")],
        {
            "commits": F.count_if(_is_commit()),
            "contributors": F.count_distinct(F.when(_is_commit(), _author())),
            "prs": F.count_if(_is_pr()),
            "forks": F.count_if(F.col("endpoint") == "forks"),
        },
    )


def code_activity_weekly(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per Monday-starting week: commits, distinct contributors, PRs, forks, repos."""
    counted = _counted_code(records, as_of)
    return metric_table(
        counted,
        F.trunc("day", "week").alias("week"),
        {
            "commits": F.count_if(_is_commit()),
            "contributors": F.count_distinct(F.when(_is_commit(), _author())),
            "prs": F.count_if(_is_pr()),
            "forks": F.count_if(F.col("endpoint") == "forks"),
            "repos": F.count_if(F.col("endpoint") == "repos"),
        },
    )


def code_contributor_retention(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Of the people whose first commit fell in a month, how many commit in each later month.

    A contributor is reduced to the set of their active months, one entry per
    calendar month at most, so a busy author costs no more than any other.
    """
    commits = with_record_day(records.where(_is_commit())).where((F.col("day") < date_lit(as_of)) & _author().isNotNull())
    people = commits.groupBy(_author().alias("author")).agg(F.collect_set(month_start(F.col("day"))).alias("months"))
    active = people.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counted = active.groupBy("cohort", since).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share"))


def code_contributors_daily_approx(records: DataFrame, as_of: str = AS_OF, rsd: float = 0.01) -> DataFrame:
    """Per day with a named commit: HyperLogLog++ distinct authors and exact commits."""
    commits = _counted_code(records, as_of).where(_is_commit())
    return (
        commits.groupBy(F.col("day").alias("timestamp"))
        .agg(
            F.approx_count_distinct(_author(), rsd).cast("bigint").alias("approx_contribs"),
            F.count(F.lit(1)).alias("commits"),
            F.count(_author()).alias("_named"),
        )
        .where(F.col("_named") > 0)
        .drop("_named")
    )


def code_contributors_rolling(records: DataFrame, as_of: str = AS_OF, days: int = 28) -> DataFrame:
    """Distinct authors and commits over the trailing ``days`` days, per day with commits.

    Exact and without materialising a set per window: each author's commit
    days are merged into covered intervals (an author committing on day d
    covers d .. d+days-1), the intervals become +1/-1 events, and a running
    sum over the calendar of event days counts the authors covering each day.
    The per-author step is partitioned by author over their distinct days;
    the running sums run over one row per calendar day.
    """
    commits = _counted_code(records, as_of).where(_is_commit() & _author().isNotNull())
    pairs = commits.select(_author().alias("name"), F.unix_date("day").alias("d")).distinct()
    by_author = Window.partitionBy("name").orderBy("d")
    islands = (
        pairs.withColumn("_gap", F.col("d") - F.lag("d").over(by_author))
        .withColumn("_new", F.when(F.col("_gap").isNull() | (F.col("_gap") > days), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(by_author.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("name", "_island")
        .agg(F.min("d").alias("_start"), F.max("d").alias("_end"))
    )
    events = islands.select(F.col("_start").alias("d"), F.lit(1).alias("delta")).unionByName(
        islands.select((F.col("_end") + days).alias("d"), F.lit(-1).alias("delta"))
    )
    daily_commits = commits.groupBy(F.unix_date("day").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    axis = (
        events.groupBy("d").agg(F.sum("delta").alias("delta"))
        .join(daily_commits, "d", "full")
        .fillna(0, ["delta", "n"])
    )
    calendar = Window.orderBy("d")
    out = (
        axis.withColumn("contributors_28d", F.sum("delta").over(calendar.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("commits_28d", F.sum("n").over(calendar.rangeBetween(-(days - 1), 0)))
        .where(F.col("n") > 0)
    )
    return out.select(
        F.date_from_unix_date("d").alias("timestamp"),
        F.col("contributors_28d").cast("bigint"),
        F.col("commits_28d").cast("bigint"),
    )


def record_identity() -> Column:
    """Grouping key of a landed record: all its values, the map as a sorted entry list."""
    return F.struct(
        "endpoint", "repo", "login", "created_at", "commit",
        F.array_sort(F.map_entries("pull_request")).alias("pull_request"),
    )


MERGED_COLUMNS = [
    "endpoint", "repo", "login", "created_at", "commit", "pull_request",
    "first_rec_id", "first_landed_at", "landings",
]


def as_merged_rows(records: DataFrame) -> DataFrame:
    """Landed records in the shape of the merged record table (one landing each)."""
    return records.select(
        "endpoint", "repo", "login", "created_at", "commit", "pull_request",
        F.col("rec_id").alias("first_rec_id"), F.col("landed_at").alias("first_landed_at"),
        F.lit(1).cast("bigint").alias("landings"),
    )


def merge_records(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landed records into the merged record table.

    Same record = same values (nulls equal, map entries as a set). The
    earliest landing (smallest landed_at, then rec_id) names the record and
    landings add up, so merging batch after batch in any split gives the
    same table. The reduction is a partial aggregate per record key.
    """
    incoming = as_merged_rows(batch)
    return distinct_records(incoming if stored is None else stored.select(*MERGED_COLUMNS).unionByName(incoming))


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per record, named by its earliest landing, with all its landings added up."""
    earliest = F.min_by(
        F.struct(*MERGED_COLUMNS[:-1]), F.struct("first_landed_at", "first_rec_id")
    )
    return (
        rows.groupBy(record_identity().alias("_key"))
        .agg(earliest.alias("_first"), F.sum("landings").alias("landings"))
        .select("_first.*", F.col("landings").cast("bigint"))
    )


def resume_daily_table(spark: SparkSession, stored_path: str, records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Append to a stored daily table only the closed days after its latest day.

    The mark is the stored table's latest day; an empty history is an error,
    because resuming from nothing would silently recompute everything. A
    second run right after the first finds no day after the new mark and
    appends nothing. Returns the whole stored table.
    """
    mark = spark.read.parquet(stored_path).agg(F.max("timestamp")).first()[0]
    if mark is None:
        raise ValueError(f"stored daily table at {stored_path} is empty; run a full refresh first")
    fresh = _daily_with_gauge(records, _counted_predicate(as_of) & (F.col("day") > F.lit(mark))).where("timestamp is not null")
    fresh.write.mode("append").parquet(stored_path)
    return spark.read.parquet(stored_path)


def record_day() -> Column:
    """The day written in a record (author date for commits), as an expression."""
    text = F.when(_is_commit(), F.col("commit.author.date")).otherwise(F.col("created_at"))
    return day_of_text(text)


def merge_records_into(spark: SparkSession, stored_root: str, batch: DataFrame) -> str:
    """Merge a batch of landed records into the stored record table at ``stored_root``, and return that folder.

    The batch's records are reduced to distinct ones and appended in one
    commit; nothing stored is rewritten or deleted, so a merge costs as much as
    its batch, however large the table is. :func:`read_merged_records` reduces
    the batches to one row per record. Writing its result to a new folder
    now and then keeps the stored rows few.
    """
    merge_records(None, batch).write.mode("append").parquet(stored_root)
    return stored_root


def read_merged_records(spark: SparkSession, stored_root: str) -> DataFrame:
    """The merged record table at ``stored_root``: one row per distinct record of all its batches."""
    return distinct_records(spark.read.parquet(stored_root).select(*MERGED_COLUMNS))


# ---------------------------------------------------------------- forum

def _likes(actions: Column) -> Column:
    """Likes on a post: ``count`` of action id 2, an element without count adding 1."""
    liked = F.filter(actions, lambda a: a["id"] == 2)
    return F.coalesce(
        F.aggregate(liked, F.lit(0).cast("bigint"), lambda acc, a: acc + F.coalesce(a["count"], F.lit(1).cast("bigint"))),
        F.lit(0).cast("bigint"),
    )


def forum_activity(forum: DataFrame, reports: DataFrame) -> DataFrame:
    """Daily forum metrics from user and post records and the two forum reports.

    One scan of the records emits up to two dated contributions per record
    (a user's registration day and last-seen day); the report rows add page
    views and topics; one aggregate by day sums them.
    """
    is_user = F.col("kind") == "user"
    is_post = F.col("kind") == "post"
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    created = F.struct(
        day_of_text("created_at").alias("timestamp"),
        F.when(is_user, one).otherwise(zero).alias("num_registered_users"),
        zero.alias("num_active_users"),
        F.when(is_post, one).otherwise(zero).alias("num_posts"),
        F.when(is_post, _likes(F.col("actions_summary"))).otherwise(zero).alias("num_likes"),
        F.when(is_post, F.coalesce(F.col("reads"), zero)).otherwise(zero).alias("num_reads"),
    )
    seen = F.struct(
        F.when(is_user, day_of_text("last_seen_at")).alias("timestamp"),
        zero.alias("num_registered_users"), one.alias("num_active_users"),
        zero.alias("num_posts"), zero.alias("num_likes"), zero.alias("num_reads"),
    )
    record_rows = (
        forum.where(is_user | is_post)
        .select(F.inline(F.array(created, seen)))
        .where(F.col("timestamp").isNotNull())
    )
    report_rows = (
        reports.where(F.col("report").isin("forum_page_views", "forum_topics"))
        .select(
            day_of_text(F.get("cells", 0)).alias("timestamp"),
            F.when(F.col("report") == "forum_page_views", int_text(F.get("cells", 1))).alias("num_pageviewes"),
            F.when(F.col("report") == "forum_topics", int_text(F.get("cells", 1))).alias("num_topics"),
        )
        .where(F.col("timestamp").isNotNull())
    )
    metrics = FORUM_COLUMNS[1:]
    return align_metrics([record_rows, report_rows], "timestamp", metrics).select(*FORUM_COLUMNS)


def unique_posts(forum: DataFrame) -> DataFrame:
    """One row per post id across overlapping pages: earliest day, largest reads and like sum."""
    return forum.where(F.col("kind") == "post").groupBy("id").agg(
        F.min(day_of_text("created_at")).alias("timestamp"),
        F.coalesce(F.max("reads"), F.lit(0)).cast("bigint").alias("reads"),
        F.max(_likes(F.col("actions_summary"))).alias("likes"),
    ).where(F.col("timestamp").isNotNull())


def forum_activity_unique_posts(forum: DataFrame) -> DataFrame:
    """Daily post metrics with each post id counted once across overlapping pages."""
    return (
        unique_posts(forum)
        .groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("num_posts"),
            F.sum("likes").cast("bigint").alias("num_likes"),
            F.sum("reads").cast("bigint").alias("num_reads"),
        )
    )


def forum_posts_monthly(forum: DataFrame) -> DataFrame:
    """Posts, likes and reads per calendar month of the post, each post counted once."""
    return (
        unique_posts(forum)
        .groupBy(F.trunc("timestamp", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("num_posts"),
            F.sum("likes").cast("bigint").alias("num_likes"),
            F.sum("reads").cast("bigint").alias("num_reads"),
        )
    )


# ---------------------------------------------------------------- chat

def counted_channels(chat: DataFrame) -> DataFrame:
    """Channel records that are not archived."""
    return chat.where(
        (F.col("kind") == "channel") & (F.col("is_archived").isNull() | (F.col("is_archived") == F.lit(False)))
    )


def reply_count(replies: Column) -> Column:
    """Number of replies of a message; 0 when the list is missing."""
    return F.coalesce(F.array_size(replies), F.lit(0)).cast("bigint")


def chat_activity(chat: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Daily chat metrics: member gauge on ``as_of``, channels, messages, replies.

    Two scans: the non-archived channel ids, and one pass over all records
    that flags messages of those channels (a left join to distinct ids,
    which never multiplies records) and emits each record's dated
    contribution; one aggregate by day sums them.
    """
    ids = (
        counted_channels(chat).select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
        .withColumn("_counted", F.lit(True))
    )
    kind = F.col("kind")
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counted_message = (kind == "message") & F.coalesce(F.col("_counted"), F.lit(False))
    counted_channel = (kind == "channel") & ~F.coalesce(F.col("is_archived"), F.lit(False))
    day = (
        F.when(kind == "member", date_lit(as_of))
        .when(counted_channel, epoch_day(F.col("created")))
        .when(counted_message, epoch_text_day("ts"))
    )
    rows = chat.join(ids, "channel_id", "left").select(
        day.alias("timestamp"),
        F.when(kind == "member", one).otherwise(zero).alias("num_registered_users"),
        F.when(counted_channel, one).otherwise(zero).alias("num_channels"),
        F.when(counted_message, one).otherwise(zero).alias("num_messages"),
        F.when(counted_message, reply_count(F.col("replies"))).otherwise(zero).alias("num_replies"),
    ).where(F.col("timestamp").isNotNull())
    # The gauge day always has a row, even when no member record landed.
    as_of_row = chat.sparkSession.range(1).select(
        date_lit(as_of).alias("timestamp"), *[zero.alias(c) for c in CHAT_COLUMNS[1:]]
    )
    return align_metrics([rows, as_of_row], "timestamp", CHAT_COLUMNS[1:]).select(*CHAT_COLUMNS)


def chat_channel_activity(chat: DataFrame) -> DataFrame:
    """Per non-archived channel: creation day, messages, replies and active days.

    Two scans, as in :func:`chat_activity`: the channel ids, then one pass
    over all records grouped by channel with conditional aggregates. The
    hot channel's messages are combined map-side by the partial aggregate.
    """
    ids = (
        counted_channels(chat).select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
        .withColumn("_counted", F.lit(True))
    )
    kind = F.col("kind")
    counted_message = (kind == "message") & F.coalesce(F.col("_counted"), F.lit(False))
    counted_channel = (kind == "channel") & ~F.coalesce(F.col("is_archived"), F.lit(False))
    per = (
        chat.where(F.col("channel_id").isNotNull() & kind.isin("channel", "message"))
        .join(ids, "channel_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count_if(counted_channel).alias("_listed"),
            F.min(F.when(counted_channel, epoch_day(F.col("created")))).alias("created"),
            F.count_if(counted_message).alias("messages"),
            F.sum(F.when(counted_message, reply_count(F.col("replies"))).otherwise(0)).cast("bigint").alias("replies"),
            F.count_distinct(F.when(counted_message, epoch_text_day("ts"))).alias("active_days"),
        )
    )
    return per.where(F.col("_listed") > 0).select("channel_id", "created", "messages", "replies", "active_days")


# ---------------------------------------------------------------- overview

OVERVIEW_COLUMNS = [
    "timestamp", "code_commits", "code_contribs", "code_pr", "forum_posts", "forum_likes",
    "forum_registered_users", "chat_messages", "chat_channels",
]


def community_daily_overview(code: DataFrame, forum: DataFrame, chat: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Code, forum and chat daily tables aligned on their days before ``as_of``."""
    cut = F.col("timestamp") < date_lit(as_of)
    parts = [
        code.where(cut).select("timestamp", F.col("num_commits").alias("code_commits"),
                               F.col("num_contribs").alias("code_contribs"), F.col("num_pr").alias("code_pr")),
        forum.where(cut).select("timestamp", F.col("num_posts").alias("forum_posts"),
                                F.col("num_likes").alias("forum_likes"),
                                F.col("num_registered_users").alias("forum_registered_users")),
        chat.where(cut).select("timestamp", F.col("num_messages").alias("chat_messages"),
                               F.col("num_channels").alias("chat_channels")),
    ]
    return align_metrics(parts, "timestamp", OVERVIEW_COLUMNS[1:]).select(*OVERVIEW_COLUMNS)


# ---------------------------------------------------------------- jobs over a table folder

def code_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return code_activity(read_table(spark, root, "code_records"))


def code_changes_since_job(spark: SparkSession, root: str) -> DataFrame:
    return code_changes_since(read_table(spark, root, "code_records"), since="2022-06-15T12:00:00Z")


def code_activity_by_repo_job(spark: SparkSession, root: str) -> DataFrame:
    return code_activity_by_repo(read_table(spark, root, "code_records"))


def code_activity_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return code_activity_weekly(read_table(spark, root, "code_records"))


def code_contributor_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return code_contributor_retention(read_table(spark, root, "code_records"))


def code_contributors_daily_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return code_contributors_daily_approx(read_table(spark, root, "code_records"))


def code_contributors_rolling_job(spark: SparkSession, root: str) -> DataFrame:
    return code_contributors_rolling(read_table(spark, root, "code_records"))


def forum_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return forum_activity(read_table(spark, root, "forum_records"), read_table(spark, root, "report_rows"))


def forum_activity_unique_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return forum_activity_unique_posts(read_table(spark, root, "forum_records"))


def forum_posts_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return forum_posts_monthly(read_table(spark, root, "forum_records"))


def chat_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_activity(read_table(spark, root, "chat_records"))


def chat_channel_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_channel_activity(read_table(spark, root, "chat_records"))


def community_daily_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return community_daily_overview(
        code_activity_job(spark, root), forum_activity_job(spark, root), chat_activity_job(spark, root)
    )


def _publish_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = publish_table(df, name, f"{shared_dir(spark)}/civicpulse/published")
    return spark.read.parquet(path)


def code_activity_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the closed-day code-hosting table and return the published rows."""
    return _publish_and_read(spark, code_activity_job(spark, root), "code_activity")


def forum_activity_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily forum table and return the published rows."""
    return _publish_and_read(spark, forum_activity_job(spark, root), "forum_activity")


def chat_activity_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily chat table and return the published rows."""
    return _publish_and_read(spark, chat_activity_job(spark, root), "chat_activity")
