"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the source's cumulative token count through that document, divided by the source's target. Ordering
all documents by finish time keeps every prefix of the mix close to the target proportions, so the
mix can be truncated at the budget. Both running sums are computed over range-sorted slices, so no
task holds an entire source, and document text is not shuffled until the plan is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.llm.expressions import columns_except
from starloom.operators.joins import skew_aware_join, null_safe_join
from starloom.operators.windows import SlicedWindow, row_number, running_sum
from starloom.storage.scratch import materialize, materialize_with_cleanup


def measure_corpus(documents: DataFrame, size: Column) -> Corpus:
    """Compute document and source sizes from rows of (`doc_id`, `source`, ...).

    Null or negative sizes are treated as 0.
    """
    entries = (
        documents.select(_entry_struct(size))
        .groupBy("entry")
        .agg(count("*").alias("rows"))
    )
    entries = materialize(entries)
    sources = entries.groupBy("entry.source").agg(
        F.sum(col("entry.size") * col("rows")).alias("source_size"),
        F.sum("rows").alias("source_rows"),
    )
    return Corpus(size, entries, materialize(sources))


@dataclass(frozen=True)
class Corpus:
    """Corpus size statistics. Use `sources` (`source`, `source_size`) to derive mixing weights."""

    size: Column
    entries: DataFrame
    sources: DataFrame

    def mix(
        self,
        weights: DataFrame,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate a token budget (default: the corpus size) by (`source`, `weight`).

        Targets are capped at `max_epochs` times the source size, and the excess is redistributed
        by weight. The mix never exceeds the budget, and falls short by less than one document
        unless the sources are exhausted. A null source is treated as a regular source. Sources
        without a positive weight and documents of size 0 are never sampled; multiple weights for a
        source are summed. Duplicate rows count as separate documents. Ties in finish time are
        broken by a seeded hash, so results are deterministic regardless of partitioning.
        """
        spark = weights.sparkSession
        sources = materialize_with_cleanup(
            spark, lambda: self._targets(weights, budget, max_epochs)
        )
        total_target = round(sources.agg(F.sum("target")).first()[0] or 0)
        expanded = _expand_entries(self.entries, sources)
        schedule = materialize_with_cleanup(
            spark, lambda: _build_schedule(expanded, total_target, max_epochs, seed)
        )
        return MixPlan(self.size, sources, self.entries, schedule)

    def _targets(
        self, weights: DataFrame, budget: int | None, max_epochs: int
    ) -> DataFrame:
        by_source = weights.filter(col("weight") > 0).groupBy("source")
        totals = by_source.agg(F.sum("weight").cast("double").alias("weight"))
        sources = materialize(
            null_safe_join(self.sources, totals, ["source"]).fillna(0, "weight")
        )
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        cap = col("source_size") * max_epochs
        scale = _solve_tokens_per_weight(sources, cap, budget)
        return sources.withColumn(
            "target", least(cap.cast("double"), col("weight") * scale)
        )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. `entry` is a struct of a document's `doc_id`, `source` and `size`.

    `sources` has each source's `source_size`, `weight` and `target`. `entries` has each distinct
    entry and its input row count, `rows`. `schedule` has one row per sampled copy of an entry:
    `entry`, `row` (0-based), `epoch` (0-based), `finish` and `position` (1-based).
    """

    size: Column
    sources: DataFrame
    entries: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return `size`, `source_size`, `target`, `taken` tokens and `copies` per input row."""
        copies = self.schedule.groupBy("entry", "row").agg(count("*").alias("copies"))
        joined = _expand_entries(self.entries, self.sources).join(
            copies, ["entry", "row"], "left"
        )
        return joined.fillna(0, "copies").select(
            "entry.doc_id",
            "entry.size",
            "source_size",
            "target",
            (col("copies") * col("entry.size")).alias("taken"),
            "copies",
            "entry.source",
        )

    def apply(self, documents: DataFrame, position: str | None = None) -> DataFrame:
        """Join the measured documents to the schedule, returning one row per sampled copy.

        `position` names an optional output column for the order in the mix. Rows with the same id,
        source and size are deduplicated first, and an arbitrary one is used for all their copies.
        """
        keyed = documents.select(
            _entry_struct(self.size), struct("*").alias("document")
        )
        sampled = keyed.dropDuplicates(["entry"]).join(self.schedule, "entry")
        if position is None:
            return sampled.select("document.*")
        other_cols = [
            f"document.{name}" for name in columns_except(documents, position)
        ]
        return sampled.select(*other_cols, col("position").alias(position))


def _solve_tokens_per_weight(sources: DataFrame, cap: Column, budget: int) -> float:
    """Find the tokens per unit weight at which capped and uncapped targets sum to the budget."""
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        allocated, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_scale = (
            (budget - (allocated or 0)) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def _entry_struct(size: Column) -> Column:
    token_count = greatest(size.cast("long"), lit(0)).alias("size")
    return struct("doc_id", "source", token_count).alias("entry")


def _expand_entries(entries: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per input row with its source statistics. The struct join key is null-safe."""
    row_index = explode(sequence(lit(0), col("rows") - 1)).alias("row")
    expanded = entries.select("entry", row_index, struct("entry.source").alias("queue"))
    source_stats = sources.withColumn("queue", struct("source")).drop(
        "source", "weight"
    )
    return skew_aware_join(
        expanded, source_stats, ["queue"], "inner", row_count="source_rows"
    )


def _build_schedule(
    df: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    size = col("entry.size")
    last_epoch = least(floor(col("target") / col("source_size")), lit(max_epochs - 1))
    candidates = (
        df.filter((size > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch.cast("int"))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "row", "entry"))
        .select("entry.source", "lot", "entry", "row", "epoch", "target")
    )
    tiebreakers = ["lot", "entry", "row"]
    finish_times = (
        SlicedWindow(["source"], ["epoch", *tiebreakers])
        .over(candidates, served=running_sum(size))
        .select((col("served") / col("target")).alias("finish"), *tiebreakers, "epoch")
    )
    return (
        SlicedWindow([], ["finish", *tiebreakers])
        .over(finish_times, spent=running_sum(size), position=row_number())
        .filter(col("spent") <= budget)
        .select("entry", "row", "epoch", "finish", "position")
    )
