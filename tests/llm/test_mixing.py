"""Test source mixing against weighted fair queueing computed one document at a time."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.llm import mixing, queries
from starloom.llm.expressions import word_count
from tests.llm.support import read_sample_column, with_conflicting_columns, split_words
from tests.support.comparing import collect_sorted_rows


def make_documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def mix_documents(documents, weights, **options):
    weights_df = documents.sparkSession.createDataFrame(
        weights.items(), "source string, weight int"
    )
    return mixing.measure_corpus(documents, word_count("text")).mix(
        weights_df, **options
    )


def compute_expected_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def test_schedule_is_fair_and_deterministic(spark, as_if_large):
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["mid"] * 80 + ["rare"] * 5 + [None] * 60
    rows = [
        (doc_id, source, "w " * rng.randint(1, 20))
        for doc_id, source in enumerate(sources)
    ]
    weights = {"hot": 1, "mid": 2, "rare": 3, None: 1}
    mix = mix_documents(make_documents(spark, rows), weights, budget=4000)

    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    targets = compute_expected_targets(sizes, weights, 4000, 3)
    assert dict(collect_sorted_rows(mix.sources, "source", "target")) == pytest.approx(
        targets
    )

    schedule = mix.schedule.orderBy("position").collect()
    assert [row.position for row in schedule] == list(range(1, len(schedule) + 1))
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    scheduled_sizes = Counter()
    for row in schedule:
        source = row.entry.source
        assert row.epoch == scheduled_sizes[source] // sizes[source]
        scheduled_sizes[source] += row.entry.size
        assert row.finish == pytest.approx(scheduled_sizes[source] / targets[source])
    assert 4000 - 20 < scheduled_sizes.total() <= 4000
    assert all(
        abs(scheduled_sizes[source] - target) < 40 for source, target in targets.items()
    )

    rerun_mix = mix_documents(
        make_documents(spark, rows[::-1]).repartition(5), weights, budget=4000
    )
    assert rerun_mix.schedule.orderBy("position").collect() == schedule


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x " * 50_000),
        (2, "a", None),
    ]
    rows += [(3, "blank", ""), (4, "unweighted", "x")]
    documents = with_conflicting_columns(
        make_documents(spark, rows), "entry", "size", "position"
    )
    mix = mix_documents(
        documents, {"a": 1, None: 1, "blank": 1}, budget=10**6, max_epochs=2
    )
    assert collect_sorted_rows(
        mix.report(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 2, 4, 8, 4),
        (1, 2, 4, 8, 4),
        (2, 0, 4, 8, 0),
        (3, 0, 0, 0, 0),
        (4, 1, 1, 0, 0),
        (None, 50_000, 50_000, 100_000, 100_000),
    ]
    assert mix.apply(documents).columns == documents.columns
    mixed_df = mix.apply(documents, "position")
    assert collect_sorted_rows(mixed_df, "doc_id") == [(1,)] * 4 + [(None,)] * 2
    assert collect_sorted_rows(mixed_df, "position") == [
        (position,) for position in range(1, 7)
    ]


def test_handles_empty_input(spark):
    assert mix_documents(make_documents(spark, []), {"a": 1}).report().collect() == []


def test_source_mix_query_on_sample_data(spark, sample_tables):
    texts = read_sample_column(sample_tables, "documents", "doc_id", "text")
    rows = queries.source_mix(spark, sample_tables).collect()
    assert {row.doc_id: row.size for row in rows} == {
        k: len(split_words(v)) for k, v in texts.items()
    }
    sizes, scheduled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        scheduled_sizes[row.source] += row.taken
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    targets = compute_expected_targets(sizes, weights, sizes.total(), 3)
    max_doc_size = max(row.size for row in rows)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.taken <= 3 * row.size
            and abs(scheduled_sizes[row.source] - row.target) <= max_doc_size
        )
