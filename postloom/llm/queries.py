"""Queries that run each operator with its production settings, as ``query(spark, data_dir)``.

A corpus is a directory with the Parquet tables ``documents`` (doc_id, text, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role,
text) and ``embeddings`` (vec_id, embedding).
"""

import hashlib
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm import bpe, chat, mixing, warc
from postloom.llm.batches import sliced_udf, struct_array
from postloom.llm.extraction import extract_main_text
from postloom.llm.jaccard import find_near_duplicate_groups
from postloom.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    text_metadata,
)
from postloom.llm.quality_rules import apply_quality_rules
from postloom.llm.segments import Similarity
from postloom.llm.top_k import quantize_vector, top_k_inner_products
from postloom.llm.toxicity import fit_toxicity_model, score_toxicity
from postloom.operators.joins import join_lookup
from postloom.sources.dataset import table_path
from postloom.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class LabelTask:
    """A classification task: its column in ``labels``, held-out fold and decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return checksum % self.folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))

    def predicted(self) -> Column:
        return F.col("score") >= self.threshold

    def report(self, scored_docs: DataFrame) -> DataFrame:
        predicted = self.predicted().cast("int").alias("predicted")
        return scored_docs.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


QUALITY = LabelTask("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = LabelTask("toxic", folds=3, held_out_fold=1, threshold=0.7)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    return QUALITY.report(
        with_quality_score(read_table(spark, data_dir, "documents"), data_dir)
    )


def with_quality_score(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a quality model fitted on the corpus's labelled documents."""
    spark = docs.sparkSession
    metadata = text_metadata()
    labels = QUALITY.training_labels(spark, data_dir)
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"), labels, metadata
    )
    return score_quality(docs, model, metadata)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(score_toxicity(docs, model))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linked by a Jaccard similarity of 85% or more on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, Similarity(shingle_words=4, percent=85))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_source_weights(SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read each back by URL, and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    path = scratch_path(spark, "archive")
    warc.write_archive(pages, path)
    size = F.length("payload").cast("long")
    payload_cols = {"payload_bytes": size, "payload_digest": F.sha1("payload")}
    records = warc.read_captures(pages, path).withColumns(payload_cols)
    records = records.select(
        "page_id", *payload_cols, "record_type", "record_id", "original_id"
    )
    resolved = warc.resolve_revisits(records, tuple(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and add digests for verification.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokenizer = bpe.Tokenizer.from_file(vocabulary_dir / VOCABULARY_FILE)

    def with_digests(ids: pa.ListArray) -> pa.StructArray:
        packed = [
            row.astype("<u4").tobytes() for row in ids.to_numpy(zero_copy_only=False)
        ]
        return struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            ids_sha256=_sha256(packed),
            decoded_sha256=_sha256(tokenizer.decode(ids).to_pylist()),
            token_ids=ids,
        )

    # This UDF is the only consumer of the ids, so it runs in the encoder's Python process.
    schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    )
    result_col = sliced_udf(with_digests, schema)("token_ids").alias("checked")
    return (
        bpe.encode_texts(docs, tokenizer)
        .select("doc_id", result_col)
        .select("doc_id", "checked.*")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the resulting turns and masked text.

    Hashing needs the whole conversation, but only multipart conversations are shuffled again.
    """
    join_key = F.struct("conv_id").alias("key")
    part = chat.part_number()
    grouped_parts = turns.select(join_key, part.alias("part")).groupBy("key")
    is_multipart = (F.min("part") < F.max("part")).alias("is_long")
    multipart_keys = materialize(grouped_parts.agg(is_multipart).filter("is_long"))
    keyed_turns = turns.select(join_key, "conv_id", "turn", "role", "text")

    def format_and_parse(join_type: str) -> DataFrame:
        selected_turns = join_lookup(keyed_turns, multipart_keys, "key", join_type)
        return chat.format_conversations(selected_turns).select(
            "conv_id",
            "part",
            chat.parse_turns("text").alias("turns"),
            F.array_join(chat.masked_texts("text", "loss_spans"), "").alias("masked"),
            F.length("text").cast("long").alias("formatted_chars"),
        )

    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "turns", "masked")))
    reassembled = format_and_parse("left_semi").groupBy("conv_id")
    reassembled = reassembled.agg(
        F.flatten(sorted_parts["turns"]).alias("turns"),
        F.array_join(sorted_parts["masked"], "").alias("masked"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return reassembled.unionByName(format_and_parse("left_anti").drop("part")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vectors by quantized inner product for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def _sha256(values: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )
