"""Permanently remove posts from published days. Unaffected days are not rewritten.

Each correction is recorded in the job's exclusions, which apply to every later build of a day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup
from postloom.operators.posts import distinct_posts
from postloom.operators.terms import term_occurrences
from postloom.operators.text import sentence_table
from postloom.plans.daily import DailyJob
from postloom.schemas import DAY, POST_KEY
from postloom.sources.journal import Journal
from postloom.sources.scratch import materialize
from postloom.sources.tables import NULL_PARTITION
from postloom.sources.warehouse import SENTENCES, TABLE_NAMES

_ENTRY_KEY = ["kind", DAY, "term"]


def flooding_authors(raw: DataFrame, one_in: int = 10) -> DataFrame:
    """Return ``yymmdd`` and ``name`` for authors with more than ``1 / one_in`` of a day's posts."""
    author_counts = distinct_posts(raw, "name").groupBy(DAY, "name").count()
    day_counts = author_counts.groupBy(DAY).agg(F.sum("count").alias("day_count"))
    is_flooding = F.col("name").isNotNull() & (
        F.col("count") * one_in > F.col("day_count")
    )
    # With one row per calendar day, the totals are safe to broadcast at any data volume.
    return (
        author_counts.join(F.broadcast(day_counts), DAY)
        .filter(is_flooding)
        .select(DAY, "name")
    )


def purge_flooding_authors(job: DailyJob, one_in: int = 10) -> DataFrame:
    """Republish each affected day without its flooding authors.

    Their rows remain in the raw table but are excluded from every rebuild of that day.
    Returns a row per table and day: table_name, yymmdd, n_authors, rows_before, rows_after and
    rtcnt_after.
    """
    flagged_authors = materialize(flooding_authors(job.raw.read(), one_in))
    days = job.raw.partitions_of(flagged_authors)
    Journal(job.raw).require_settled(days)
    partition_keys = ["table_name", DAY]
    get_totals = job.warehouse.partition_totals
    before = materialize(
        get_totals().select(*partition_keys, F.col("n_rows").alias("rows_before"))
    )

    job.mark_stale(dict.fromkeys(TABLE_NAMES, days))
    job.exclusions.purge(flagged_authors)
    job.run(days)

    after = get_totals().withColumnsRenamed(
        {"n_rows": "rows_after", "rtcnt": "rtcnt_after"}
    )
    authors_per_day = flagged_authors.groupBy(DAY).agg(F.count("*").alias("n_authors"))
    return (
        after.join(before, partition_keys, "left")
        .join(authors_per_day, DAY, "left")
        .fillna(0, ["n_authors", "rows_before"])
        .select(
            *partition_keys, "n_authors", "rows_before", "rows_after", "rtcnt_after"
        )
    )


def apply_delete_notices(job: DailyJob, notices: DataFrame) -> DataFrame:
    """Delete rows whose ``status_id`` matches a notice's ``deleted_id`` from all partitions.

    A status redelivered later is neither published nor backed up, and the next run deletes it from
    the raw table. That table is updated last, so a retry after an interruption finds the same
    rows. Returns a row per affected index entry: kind, yymmdd, term, cnt_before, and the current
    cnt, id and rtcnt. An entry that no longer exists has a cnt of 0.
    """
    if "status_id" not in job.raw.schema.names:
        raise ValueError(
            f"{job.raw.path} does not keep the ids that delete notices name"
        )
    journal = Journal(job.raw)
    journal.recover()
    job.exclusions.withdraw(notices.select(F.col("deleted_id").alias("status_id")))
    deleted_ids = job.exclusions.statuses.read().select("status_id")
    rows_to_delete = materialize(
        join_lookup(job.raw.read(), deleted_ids, "status_id", "left_semi")
    )
    partitions = job.raw.partitions_of(rows_to_delete, with_null=True)
    days = [day for day in partitions if day != NULL_PARTITION]

    join_keys = [*_ENTRY_KEY, *job.warehouse.layout.keys]
    terms = term_occurrences(rows_to_delete).select(_ENTRY_KEY).distinct()
    affected_entries = job.warehouse.term_index(days).join(terms, _ENTRY_KEY)
    before = materialize(
        affected_entries.select(*join_keys, F.col("cnt").alias("cnt_before"))
    )

    raw = job.raw.read(days)
    days_by_table = {
        name: table.stored(days) for name, table in job.warehouse.tables.items()
    }
    published_days = sorted(set().union(*days_by_table.values()))
    if job.backup_path is not None:
        backup = job.raw.at(job.backup_path)
        backup_days = sorted({*backup.stored(days), *published_days})
        backup.replace(
            job.exclusions.without_withdrawn(raw), backup_days, cluster=False
        )
    sentences = _rebuild_sentences_for_posts(
        job, published_days, rows_to_delete.select(POST_KEY)
    )
    job.publish(raw, days_by_table, job.present_origins(days), sentences)
    with job.keeping_current(days):
        journal.rewrite(partitions, job.exclusions.without_withdrawn)
    return before.join(job.warehouse.term_index(days), join_keys, "left").fillna(
        0, ["cnt"]
    )


def _rebuild_sentences_for_posts(
    job: DailyJob, days: list[str], posts: DataFrame
) -> DataFrame | None:
    """Return the sentences for ``days``, reprocessing only the remaining rows of ``posts``.

    Returns ``None`` if the stored sentences are missing or stale.
    """
    if job.missing(days)[SENTENCES]:
        return None
    unchanged = join_lookup(
        job.warehouse.tables[SENTENCES].read(days), posts, POST_KEY, "left_anti"
    )
    affected_rows = join_lookup(job.raw.read(days), posts, POST_KEY, "left_semi")
    return unchanged.unionByName(
        sentence_table(job.publishable(affected_rows, days), job.keep_dots)
    )
