"""Prepare training tokens from raw documents: filter by quality, deduplicate, mix and tokenize.

Each stage has the signature ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus
directory described in :mod:`postloom.llm.queries`. All stages except the last preserve their input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm import mixing, queries
from postloom.llm.jaccard import drop_near_duplicates
from postloom.llm.quality_rules import apply_quality_rules
from postloom.llm.segments import Similarity
from postloom.sources.scratch import ScratchTables, materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones."""
    return _filter_documents(apply_quality_rules(_pack_documents(docs)), F.col("kept"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the corpus's quality classifier. Null text is scored as empty."""
    scored = queries.with_quality_score(_pack_documents(docs), sf_dir)
    return _filter_documents(scored, queries.QUALITY.predicted())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using 80% similarity on five-word shingles.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so every source reaches its target share of words."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    plan = mixing.plan_mix(packed, mixing.cyclic_source_weights(queries.SOURCE_WEIGHTS))
    return mixing.explode_copies(plan.select("document", "copies")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including copies, as token ids with digests. Null text yields no tokens."""
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the corpus documents, materializing each stage's output."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchTables() as scratch:
        for stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the text and pack the full row into a struct to avoid column name collisions."""
    return docs.select("text", F.struct("*").alias("document"))


def _filter_documents(packed: DataFrame, condition: Column) -> DataFrame:
    return packed.filter(condition).select("document.*")
