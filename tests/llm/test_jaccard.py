"""Tests that the Jaccard join matches a brute-force all-pairs comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from loanatlas.llm import jaccard, plans
from loanatlas.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    prune_candidates,
    similarity_classes,
)
from loanatlas.llm.shingles import Words, compute_minhashes
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def shingles(text, width=5):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, threshold=0.8, width=5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    degrees, labels = [0] * len(rows), list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_class_id(target_label):
        ids = (row[0] for row, label in zip(rows, labels) if label == target_label)
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], get_class_id(label), degree)
        for row, label, degree in zip(rows, labels, degrees)
    ]


def generate_near_duplicates(seed, count, num_words, max_edits):
    rng = random.Random(seed)
    base_words = generate_text(seed, num_words).split()
    for _ in range(count):
        edited = list(base_words)
        for _ in range(rng.randint(0, max_edits)):
            edited[rng.randrange(num_words)] = f"edit{rng.randrange(3)}"
        yield " ".join(edited)


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(part_texts=7), JaccardJoin(0.5, shingle_words=3, part_shingles=900)],
)
def test_multi_partition_groups_near_threshold_match_brute_force(spark, join):
    texts = [
        *generate_near_duplicates(1, 120, 100, 4),
        *generate_near_duplicates(2, 40, 30, 6),
        *generate_near_duplicates(3, 5, 400, 2),
    ]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(n, n % 25)}" for n in range(50)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = brute_force(rows, join.threshold, join.shingle_words)
    assert_same_rows(
        similarity_classes(make_corpus_df(spark, rows), join).collect(), expected
    )
    deduplicated_rows = (
        drop_near_duplicates(make_corpus_df(spark, rows), join)
        .select("doc_id")
        .collect()
    )
    assert_same_rows(deduplicated_rows, {(class_id,) for _, class_id, _ in expected})


@pytest.mark.parametrize("operator", [similarity_classes, drop_near_duplicates])
def test_templated_pages_are_compared_only_with_near_duplicates(
    spark, monkeypatch, operator
):
    # Unrelated pages have a similarity of 0.55 to 0.76. Every tenth page has a near-duplicate.
    pages = [
        f"{generate_text('template', 100)} {generate_text(n, 15 + n % 25)}"
        for n in range(800)
    ]
    rows = list(enumerate([*pages, *(f"{page} Again." for page in pages[::10])]))
    tile_row_count = spark.sparkContext.accumulator(0)
    original_linker = jaccard._tile_linker

    def spy_tile_linker(*args, **kwargs):
        link_tile = original_linker(*args, **kwargs)
        return lambda tile: tile_row_count.add(len(tile)) or link_tile(tile)

    monkeypatch.setattr(jaccard, "_tile_linker", spy_tile_linker)
    result_df, expected = operator(
        make_corpus_df(spark, rows), JaccardJoin(part_texts=10)
    ), brute_force(rows)
    if operator is drop_near_duplicates:
        result_df, expected = result_df.select("doc_id"), {
            (class_id,) for _, class_id, _ in expected
        }
    assert_same_rows(result_df.collect(), expected)
    assert 160 <= tile_row_count.value < len(rows) / 2


def test_exact_threshold_transitive_matches_short_texts_and_edge_cases(spark):
    words = generate_text(1, 104).split()
    chain_words = generate_text(2, 300).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[-83:]))]
    rows += [(10 + n, " ".join(chain_words[10 * n : 10 * n + 104])) for n in range(15)]
    rows += [
        (50, "Two  words"),
        (51, "two\nWORDS"),
        (52, "two words more"),
        *make_edge_case_documents(),
    ]
    actual = similarity_classes(make_corpus_df(spark, rows)).collect()
    assert {
        (2, 1, 1),
        (3, 3, 0),
        (24, 10, 1),
        (51, 50, 1),
        (52, 52, 0),
        (-6, -6, 0),
    } <= set(actual)
    assert_same_rows(actual, brute_force(rows))


def test_deduplication_keeps_one_full_row_per_class(spark):
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, make_edge_case_documents())
    )
    expected = set(make_edge_case_documents()) - {(901, generate_text("twice", 30))}
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)
    assert_preserves_extra_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small_sample, sample_documents):
    actual = plans.similar_documents(spark, small_sample).collect()
    assert_same_rows(actual, brute_force(sample_documents))


def test_minhash_agreements_are_binomial_and_pruning_keeps_similar_pairs():
    word_lists = [generate_text(n, 104).split() for n in range(400)]
    prefixes = [
        " ".join(words[:size]) for size in (104, 84, 34) for words in word_lists
    ]
    signatures = compute_minhashes(*Words.of(pa.array(prefixes)).shingle_hashes(5), 192)
    agreements = (signatures[:400] == signatures[400:800]).sum(axis=1)
    assert agreements.mean() == pytest.approx(192 * 0.8, abs=1)
    assert agreements.std() == pytest.approx(math.sqrt(192 * 0.8 * 0.2), rel=0.15)

    min_agreements = [
        JaccardJoin().least_agreements(num_hashes) for num_hashes in range(32, 193, 32)
    ]
    similar_pairs, dissimilar_pairs = (
        np.array([range(400), range(start, start + 400)]) for start in (400, 800)
    )
    retained_pairs = prune_candidates(
        np.hstack([similar_pairs, dissimilar_pairs]),
        signatures.astype(np.uint8),
        min_agreements,
    )
    assert np.array_equal(retained_pairs, similar_pairs)


def test_blank_texts_have_no_shingles():
    hashes, offsets = Words.of(pa.array(["", " \n"])).shingle_hashes(5)
    assert not compute_minhashes(hashes, offsets, 32).any() and list(offsets) == [
        0,
        0,
        0,
    ]


def test_rejects_threshold_that_requires_more_hashes():
    with pytest.raises(ValueError, match="more hashes"):
        JaccardJoin(threshold=0.01)
