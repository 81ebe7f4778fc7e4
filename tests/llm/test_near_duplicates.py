"""Test near-duplicate clustering against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.minhash import TensoredBands
from starloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starloom.llm.prefix_filter import find_cross_component_candidates
from starloom.llm.words import RaggedArray
from starloom.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    generate_prose,
    read_sample_column,
    with_conflicting_columns,
    split_words,
)
from tests.support.comparing import collect_sorted_rows


def shingle_set(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right):
    min_size, max_size = sorted([len(left), len(right)])
    return (
        min_size > 0
        and 5 * min_size >= 4 * max_size
        and 9 * len(left & right) >= 4 * (min_size + max_size)
    )


def cluster_by_brute_force(texts, width):
    shingle_sets = [shingle_set(text, width) for text in texts]
    labels = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if labels[a] != labels[b] and is_similar(shingle_sets[a], shingle_sets[b]):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def apply_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build copies on both sides of the threshold, a transitive chain, and shared-passage texts."""
    texts = [
        apply_edits(generate_prose(1, 120), 1 + seed % 9, seed) for seed in range(150)
    ]
    chain_words = generate_prose(2, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_prose(3, 80)} {generate_prose(100 + seed, 4 + seed % 30)}"
        for seed in range(120)
    ]
    texts += [
        generate_prose(4, 60),
        generate_prose(4, 60).upper(),
        "É a",
        "é a",
        "x",
        "X",
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, as_if_large, width):
    texts = make_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(width)
    )
    assert collect_sorted_rows(clusters_df) == cluster_by_brute_force(texts, width)


def test_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    texts = ["a b c d e", "a b c d", "a b c d", "a b c", "a b c d e", None, "z"]
    documents = with_conflicting_columns(
        make_corpus(spark, texts, [3, 4, 4, 1, None, 9, None]), "node", "value"
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(documents, SimilarityConfig(1))
    ) == [
        (1, 3, 1, True),
        (3, 5, 3, True),
        (4, 4, 3, False),
        (9, 0, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(documents, SimilarityConfig(1))
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (9,),
        (None,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []


def test_half_key_collisions_match_binomial_mean_and_variance():
    bands = TensoredBands.for_threshold(0.8)
    assert (bands.collections, bands.hashes_each) == (28, 4)
    values = np.random.default_rng(0).integers(0, 2**64, (2000, 100), np.uint64)
    offsets = np.arange(2001) * 90
    left, right = (
        bands.sketch(RaggedArray(shingles.ravel(), offsets))
        .field("half_keys")
        .flatten()
        .to_numpy()
        for shingles in (values[:, :90], values[:, 10:])
    )
    collision_counts = (left == right).reshape(2000, -1).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(28 * 0.8**4, rel=0.02)
    assert collision_counts.var() == pytest.approx(28 * 0.8**4 * (1 - 0.8**4), rel=0.15)


def test_shared_passage_and_large_component_produce_no_candidates(spark):
    passage = list(range(60))
    dissimilar_sets = [
        passage + [1000 * node + i for i in range(9)] for node in range(1, 301)
    ]
    similar_sets = [
        passage + [-1 - i for i in range(40)] + [-100 - node] for node in range(300)
    ]
    columns = {
        "node": range(602),
        "component": [*range(300), *[300] * 300, 600, 601],
        "shingles": [
            *dissimilar_sets,
            *similar_sets,
            list(range(100, 110)),
            list(range(100, 108)),
        ],
    }
    shingles_df = materialize(spark.createDataFrame(pa.table(columns)))
    assert collect_sorted_rows(find_cross_component_candidates(shingles_df, 80)) == [
        (600, 601)
    ]


def test_clustering_scales_to_many_documents_sharing_a_passage(spark):
    unique_word_counts = [1 + i % 30 for i in range(30_000)]
    passage = generate_prose(1, 81)
    texts = [
        " ".join([passage, *(f"own{i}x{word_index}" for word_index in range(count))])
        for i, count in enumerate(unique_word_counts)
    ]
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(2)
    )
    expected = [
        (i, 0 if count < 20 else i) for i, count in enumerate(unique_word_counts)
    ]
    assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == expected


def test_near_duplicates_query_on_sample_data(spark, sample_tables):
    texts = read_sample_column(sample_tables, "documents", "doc_id", "text")
    expected = cluster_by_brute_force(
        [texts[doc_id] for doc_id in range(len(texts))], 2
    )
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, sample_tables)) == expected
    )
