"""Five-stage pipeline from raw documents to packed training sequences. Usage: `corpus_pipeline.py FOLDER OUTPUT`.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. The first four stages filter rows and preserve all columns, including extra ones. Null text is
treated as empty, and empty input produces empty output. See the operators in `fleetmuster.llm` for other edge cases.
The last stage returns chunks with their positions and token IDs; the script assembles them into one row per sequence.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.llm.decontamination import drop_contaminated
from fleetmuster.llm.exact_dedup import drop_exact_duplicates
from fleetmuster.llm.near_dedup import drop_near_duplicates
from fleetmuster.llm.packing import assemble_sequences
from fleetmuster.llm.queries import packed_tokens
from fleetmuster.llm.tables import table, read_training_labels
from fleetmuster.llm.toxicity import drop_toxic, fit_toxicity
from fleetmuster.session import build_session
from fleetmuster.sources.scratch import ScratchSpace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop documents scoring at or above their language's threshold.

    If no document is labelled toxic, there is nothing to train on and all documents are retained.
    """
    labels = read_training_labels(spark, sf_dir, "toxic")
    return drop_toxic(
        docs, fit_toxicity(docs, labels), labels, ScratchSpace(spark, "toxic")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingle similarity (threshold 0.8) and keep the smallest ID per cluster."""
    return drop_near_duplicates(docs, ScratchSpace(spark, "near-copies"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, table(spark, sf_dir, "benchmark"), ScratchSpace(spark, "contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token `ids`, a position in a 2048-token sequence."""
    return packed_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    assemble_sequences(run_pipeline(build_session(), sys.argv[1])).write.parquet(
        sys.argv[2]
    )
