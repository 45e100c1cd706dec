"""Validate a migration by comparing two sets of stored indexes. Neither side is modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.postings import explode_postings
from postloom.schemas import DAY
from postloom.sources.scratch import materialize
from postloom.sources.warehouse import Warehouse


def reconcile_indexes(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return each mismatched entry with both sides' metrics and its shared id count, ``n_shared``.

    The ``verdict`` is ``only_old``, ``only_new`` or ``changed``. Posting lists are compared by
    hash, so only the lists that differ are exploded into ids and shuffled.
    """
    if old.layout != new.layout:
        raise ValueError("indexes can be compared only if they have the same layout")
    join_key = ["kind", DAY, "term", *old.layout.keys]
    is_new = F.col("is_new")
    entries = old.term_index().withColumn("is_new", F.lit(False))
    entries = entries.union(new.term_index().withColumn("is_new", F.lit(True)))

    metrics = F.struct("cnt", "rtcnt", F.sha2("id", 256).alias("digest"))
    comparison = entries.groupBy(join_key).agg(
        F.max(F.when(~is_new, metrics)).alias("old"),
        F.max(F.when(is_new, metrics)).alias("new"),
    )
    mismatches = materialize(comparison.filter(~F.col("old").eqNullSafe(F.col("new"))))

    digests_match = F.col("old.digest") == F.col("new.digest")
    changed_lists = entries.join(
        mismatches.filter(~digests_match), join_key, "left_semi"
    )
    is_shared = (F.bool_or(is_new) & F.bool_or(~is_new)).alias("shared")
    posts = explode_postings(changed_lists).groupBy(*join_key, "id").agg(is_shared)
    overlaps = posts.groupBy(join_key).agg(F.count_if("shared").alias("overlap"))

    def zero_if_null(count: Column) -> Column:
        return F.coalesce(count, F.lit(0))

    verdict = F.when(F.col("new").isNull(), "only_old").when(
        F.col("old").isNull(), "only_new"
    )
    return mismatches.join(overlaps, join_key, "left").select(
        *join_key,
        verdict.otherwise("changed").alias("verdict"),
        zero_if_null(F.col("old.cnt")).alias("cnt_old"),
        zero_if_null(F.col("new.cnt")).alias("cnt_new"),
        F.when(digests_match, F.col("new.cnt"))
        .otherwise(zero_if_null(F.col("overlap")))
        .alias("n_shared"),
        F.col("old.rtcnt").alias("rtcnt_old"),
        F.col("new.rtcnt").alias("rtcnt_new"),
    )
