"""Mix sources to target weights with pivotal sampling, using only Spark expressions.

If a source's target requires 1.4 copies of each document, every document gets one copy and the
remaining 0.4 is resolved by pivotal sampling (Deville and Tillé, 1998). Each step pools the
residual word quotas (``owed``) of two documents and assigns as much as possible to one of them,
with probabilities that preserve both expected values. At most one of the two remains undecided.
Small groups are sampled in parallel, and their undecided documents (``survivor``) are combined by
tree aggregation. Every step preserves the total quota, so a source misses its target by at most
half a document. With independent Bernoulli sampling, the error would grow with the square root of
the document count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.execution import union_all
from postloom.llm.words import WORD_PATTERN
from postloom.operators.joins import join_lookup
from postloom.sources.scratch import ScratchTables, materialize

_UNIT_KEYS = ["origin", "unit"]


def cyclic_source_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    return F.array(*map(F.lit, weights))[F.col("source_number") % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many ``copies`` of each ``doc_id, text, source`` row to include in the mix.

    ``weight`` is an expression over ``source`` or its index ``source_number``; null counts as 0.
    The word budget, ``share`` of all words, is allocated to sources by weight. Each source is
    capped at ``max_copies`` times its word count, and any excess is redistributed to the others.
    ``fan_in`` is the number of documents sampled together in each tree node. The result also
    includes the row's word count as ``size``, and its source's ``source_size`` and ``target``.

    A null source is treated as its own source. Null or empty texts have zero words and zero copies.
    Rows with the same id, text and source form one sampling unit and get the same number of copies.
    The result is deterministic for a given seed and input, regardless of partitioning or row order.
    Empty input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError("a duel takes two documents, so fan_in must be at least 2")
    # Wrap the source in a struct to make the join key null-safe.
    join_keys = [
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("unit"),
    ]
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with ScratchTables() as scratch:
        by_unit = docs.select(*join_keys, word_count.alias("size")).groupBy(_UNIT_KEYS)
        units = scratch.store(
            by_unit.agg(F.max("size").alias("size"), F.count("*").alias("n_rows"))
        )
        sources = scratch.store(
            _compute_source_targets(units, weight, share, max_copies)
        )
        units = join_lookup(units, sources, "origin", rows_per_key="n_units")
        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        units = units.withColumn("rate", F.least(rate, F.lit(max_copies)))

        max_units = sources.agg(F.max("n_units")).first()[0] or 0
        selected = _sample_extra_copies(units, max_units, fan_in, scratch).withColumn(
            "extra", F.lit(1)
        )
        copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
        plan_cols = ["size", "source_size", "target", "copies"]
        plan = units.join(selected, _UNIT_KEYS, "left").withColumn("copies", copies)
        plan = materialize(plan.select(*_UNIT_KEYS, "n_rows", *plan_cols))

    rows = docs.drop(*plan_cols).select(F.struct("*").alias("row"), *join_keys)
    return join_lookup(rows, plan, _UNIT_KEYS, rows_per_key="n_rows").select(
        "row.*", *plan_cols
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row from :func:`plan_mix` ``copies`` times."""
    repeated = F.explode(F.array_repeat(F.struct("*"), F.col("copies")))
    return plan.select(repeated.alias("row")).select("row.*")


def _compute_source_targets(
    units: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count. The windows process only one row per source."""
    sources = units.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.count("*").alias("n_units"),
    )
    global_window = Window.partitionBy(F.lit(0))
    index = (
        F.row_number().over(global_window.orderBy(F.asc_nulls_last("origin.source")))
        - 1
    )
    sources = sources.withColumns(
        {"source": F.col("origin.source"), "source_number": index}
    )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )

    # Water-filling: sources reach their caps in order of cap / weight. If only the preceding sources
    # are capped, the rest get ``level`` words per unit of weight. The final level is the maximum.
    cap = max_copies * F.col("source_size")
    fill_order = global_window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_number"
    )
    capped_words = (
        F.sum(cap).over(fill_order.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    uncapped_weight = F.sum("weight").over(
        fill_order.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.try_divide(
        share * F.sum("source_size").over(global_window) - capped_words, uncapped_weight
    )
    final_level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    target = F.least(cap.cast("double"), final_level * F.col("weight"))
    return sources.withColumn("level", level).select(
        "origin", "source_size", "n_units", target.alias("target")
    )


def _sample_extra_copies(
    units: DataFrame, max_units: int, fan_in: int, scratch: ScratchTables
) -> DataFrame:
    """Sample the units that get one extra copy beyond ``floor(rate)``."""
    words = (F.col("size") * F.col("n_rows")).cast("double")
    fraction = F.col("rate") % 1
    candidates = units.filter(fraction > 0).select(
        "origin",
        F.pmod("unit", F.col("n_units")).alias("node"),
        _sampling_candidate(F.col("unit"), words, fraction * words).alias("survivor"),
    )
    selected_by_level: list[DataFrame] = []
    while not selected_by_level or fan_in ** len(selected_by_level) < max_units:
        parent = F.floor(F.col("node") / fan_in).alias("node")
        # Process the largest units first so that the one left undecided tends to be small.
        sorted_candidates = F.sort_array(F.collect_list("survivor"), asc=False).alias(
            "met"
        )
        nodes = candidates.groupBy("origin", parent).agg(sorted_candidates)
        outcome = _pivotal_sample(F.col("met"), level=len(selected_by_level)).alias(
            "outcome"
        )
        nodes = nodes.select("origin", "node", outcome).select(
            "origin", "node", "outcome.*"
        )
        candidates = scratch.store(nodes)
        selected_by_level.append(
            candidates.select("origin", F.explode("winners").alias("unit"))
        )

    # Each source's last undecided unit cannot be paired, so round it to the nearest whole copy.
    rounded_up = candidates.filter(
        2 * F.col("survivor.owed") >= F.col("survivor.words")
    )
    return union_all([*selected_by_level, rounded_up.select("origin", "survivor.unit")])


def _sampling_candidate(unit: Column, words: Column, quota: Column) -> Column:
    return F.struct(words.alias("words"), unit.alias("unit"), quota.alias("owed"))


def _pivotal_sample(candidates: Column, level: int) -> Column:
    """Run sequential pivotal sampling over an array of candidates.

    Return a struct of the selected units (``winners``) and the undecided candidate (``survivor``).
    """

    def make_state(undecided: Column, selected: Column) -> Column:
        return F.struct(undecided.alias("survivor"), selected.alias("winners"))

    def sample_pair(acc: Column, incoming: Column) -> Column:
        current = acc["survivor"]
        total_quota = current["owed"] + incoming["owed"]

        def compute_gain(candidate: Column) -> Column:
            return F.least(total_quota, candidate["words"]) - candidate["owed"]

        def transfer_quota(recipient: Column, donor: Column) -> Column:
            remainder = _sampling_candidate(
                donor["unit"], donor["words"], total_quota - recipient["words"]
            )
            selected_state = make_state(
                remainder, F.array_append(acc["winners"], recipient["unit"])
            )
            undecided_state = make_state(
                _sampling_candidate(recipient["unit"], recipient["words"], total_quota),
                acc["winners"],
            )
            return F.when(total_quota >= recipient["words"], selected_state).otherwise(
                undecided_state
            )

        uniform_draw = (
            F.xxhash64(F.lit(level), current["unit"], incoming["unit"]) / 2.0**64 + 0.5
        )
        choose_current = uniform_draw * (
            compute_gain(current) + compute_gain(incoming)
        ) < compute_gain(incoming)
        return F.when(choose_current, transfer_quota(current, incoming)).otherwise(
            transfer_quota(incoming, current)
        )

    initial_state = make_state(candidates[0], F.array().cast("array<long>"))
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, sample_pair
    )
