"""Predefined queries that each apply one operator to a full corpus table and report results for every document.

Large outputs, such as token ids and span lists, are reported as checksums so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from fleetmuster.llm.context_tree import compute_context_tree_scores
from fleetmuster.llm.decontamination import find_contamination
from fleetmuster.llm.exact_dedup import find_exact_duplicates
from fleetmuster.llm.near_dedup import near_duplicates
from fleetmuster.llm.packing import tokenize_into_pieces, pack_pieces
from fleetmuster.llm.quality import fit_quality, score_quality
from fleetmuster.llm.secret_scan import PATTERN_KINDS, scan_secrets
from fleetmuster.llm.tables import (
    LABEL_FOLDS,
    held_out,
    read_repartitioned_documents,
    table,
    read_training_labels,
)
from fleetmuster.llm.token_shards import read_documents, write_token_shards
from fleetmuster.llm.tokenizing import tokenizer_path
from fleetmuster.llm.toxicity import fit_toxicity, judge_toxicity
from fleetmuster.llm.unigram import compute_unigram_scores
from fleetmuster.sources.scratch import ScratchSpace

LANGUAGE_MODEL_FOLDS = 10
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 2048


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets `QUALITY_THRESHOLD`."""
    docs = table(spark, sf_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    )
    return scored.select(
        "doc_id", held_out(LABEL_FOLDS), "score", _predict_label(QUALITY_THRESHOLD)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-tree (`score`) and unigram (`base_score`) models."""
    docs = read_repartitioned_documents(spark, sf_dir)
    is_training = ~held_out(LANGUAGE_MODEL_FOLDS)
    scratch = ScratchSpace(spark, "language-model")
    unigram_scores = scratch.keep(
        compute_unigram_scores(docs, is_training, scratch)
    ).alias("words")
    context_tree_scores = compute_context_tree_scores(docs, is_training, scratch).alias(
        "bytes"
    )
    joined = unigram_scores.join(
        context_tree_scores,
        expr("words.doc_id <=> bytes.doc_id AND words.text_key = bytes.text_key"),
    )
    return joined.drop(col("bytes.doc_id")).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("words.log10_probability").alias("base_score"),
        col("bytes.log10_probability").alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicates(
        table(spark, sf_dir, "documents"), ScratchSpace(spark, "exact-duplicates")
    )


def token_shard_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, then read back each document's offset and checksum."""
    output_dir = ScratchSpace(spark, "token-shards").folder
    write_token_shards(
        table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return _with_checksum(read_documents(spark, output_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of `SEQUENCE_TOKENS` tokens."""
    pieces = _with_checksum(
        _tokenize_documents(read_repartitioned_documents(spark, sf_dir))
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS, ScratchSpace(spark, "packing"))


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's `ids`, checksum, sequence and offset within the sequence."""
    packed = pack_pieces(
        _tokenize_documents(docs),
        SEQUENCE_TOKENS,
        ScratchSpace(docs.sparkSession, "packing"),
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return near_duplicates(
        read_repartitioned_documents(spark, sf_dir),
        ScratchSpace(spark, "near-duplicates"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predictions at `TOXICITY_THRESHOLD` and its language's `threshold`."""
    docs = table(spark, sf_dir, "documents")
    labels = read_training_labels(spark, sf_dir, "toxic")
    return judge_toxicity(
        docs, fit_toxicity(docs, labels), labels, ScratchSpace(spark, "toxicity")
    ).select(
        "doc_id",
        held_out(LABEL_FOLDS),
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        "threshold",
        "rejected",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a checksum of the pattern matches, and the `spans` of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    return scan_secrets(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_findings(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with a benchmark item, and which items match."""
    return find_contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_into_pieces(
        docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS
    )


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
