"""Queries that run each operator on its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starloom.llm import mixing
from starloom.llm.expressions import join_distinct_labels, text_or_empty, word_count
from starloom.llm.fingerprints import fingerprint
from starloom.llm.license_rules import RULES, Priority, Rule
from starloom.llm.license_scan import scan_licenses
from starloom.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from starloom.llm.neighbours import build_index
from starloom.llm.packing import Packer
from starloom.llm.pieces import tokenize_into_pieces
from starloom.llm.quality import QualityModel, fit_quality_model
from starloom.llm.repeated_lines import remove_repeated_lines
from starloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokenizer import get_tokenizer_path
from starloom.operators.sizes import repartition_if_small
from starloom.operators.windows import SlicedWindow, row_number

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.3

# Literal mentions of the four most common licences, counted even when another rule overrides them.
_LICENSE_MENTION_RULES = (
    Rule("gpl", Priority.FAMILY, "gnu", "gnu general public license"),
    Rule("apache", Priority.FAMILY, "apache", "apache license"),
    Rule("cc-by", Priority.FAMILY, "cc", "cc by"),
    Rule("mit", Priority.FAMILY, "license", "mit license"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the corpus, repartitioning small inputs so that all cores are used."""
    return repartition_if_small(read_table(spark, source_dir, "documents"), "doc_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the words sampled per document, weighting sources 1, 2, 3, 1, 2, ... in name order."""
    corpus = mixing.measure_corpus(
        read_documents(spark, source_dir), word_count("text")
    )
    sources = corpus.sources.select("source", col("source").isNull().alias("unnamed"))
    ranked_sources = SlicedWindow([], ["unnamed", "source"]).over(
        sources, place=row_number()
    )
    weights = ranked_sources.select(
        "source", ((col("place") - 1) % 3 + 1).alias("weight")
    )
    return corpus.mix(weights, max_epochs=3).report()


def fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's anchors and their distinct hashes."""
    return fingerprint(read_documents(spark, source_dir)).select(
        "doc_id", "anchors", "fingerprint"
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% Jaccard threshold on word bigrams."""
    return cluster_near_duplicates(
        read_documents(spark, source_dir), SimilarityConfig(shingle_words=2)
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each text and report the removed spans."""
    cleaned = remove_repeated_lines(
        read_documents(spark, source_dir).select("doc_id", "text")
    )
    lengths = transform("removed_spans", lambda span: span["end"] - span["start"])
    removed_chars = aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x)
    return cleaned.select(
        "doc_id",
        size("removed_spans").cast("long").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        "removed_spans",
        "text",
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, excluding self-matches, for ids divisible by 100."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0), 10
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those that exceed the sequence length."""
    counts = count_tokens(
        read_documents(spark, source_dir), get_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by a checksum."""
    pieces = training_pieces(read_documents(spark, source_dir))
    return Packer(SEQUENCE_LENGTH).pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List secrets per document as `kind:start:end`, with counts and a hash of pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, source_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect each document's licences and locate literal mentions of the four most common ones."""
    scanned = scan_licenses(
        read_documents(spark, source_dir), rules=(*_LICENSE_MENTION_RULES, *RULES)
    )
    mentions = F.filter(
        "detections", lambda detection: detection["rule"] < len(_LICENSE_MENTION_RULES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).cast("long").alias("first_word"),
        array_max(mentions["start"]).cast("long").alias("last_word"),
        join_distinct_labels(mentions["label"]).alias("base_labels"),
        join_distinct_labels(concat(mentions["label"], "licenses")).alias("labels"),
        col("confidence").alias("score"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the 20% holdout set."""
    documents = read_documents(spark, source_dir)
    model = fit_quality_model_with_holdout(
        documents, read_table(spark, source_dir, "labels")
    )
    return model.score(documents).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def fit_quality_model_with_holdout(
    documents: DataFrame, labels: DataFrame
) -> QualityModel:
    """Fit the quality classifier, holding out 20% of the labels for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_holdout()))


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence."""
    return tokenize_into_pieces(
        documents,
        get_tokenizer_path(TOKENIZER_FILE),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
