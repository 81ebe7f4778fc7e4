"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last return the `documents`
schema. Extra columns pass through. Null text is treated as empty; since it has no words, the
mixing stage never samples it. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sqrt

from starloom.llm import mixing
from starloom.llm.expressions import word_count
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import Packer
from starloom.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_LENGTH,
    fit_quality_model_with_holdout,
    read_documents,
    read_table,
    training_pieces,
)
from starloom.llm.secret_scan import redact_secrets
from starloom.session import build_session
from starloom.storage.scratch import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    return fit_quality_model_with_holdout(
        docs, read_table(spark, sf_dir, "labels")
    ).keep(docs, MIN_QUALITY)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, weighting each source by the square root of its size.

    Large sources are downsampled, and small sources are upsampled for at most three epochs.
    """
    corpus = mixing.measure_corpus(docs, word_count("text"))
    weights = corpus.sources.select("source", sqrt("source_size").alias("weight"))
    return corpus.mix(weights, max_epochs=3).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token `ids` and assign each a training sequence position."""
    return Packer(SEQUENCE_LENGTH).pack(training_pieces(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("secrets", blank_out_secrets),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, releasing each stage's Parquet once the next is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_documents(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
