from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from flowprofile.functions.hashing import mix64
from flowprofile.llm import jobs, joins
from flowprofile.llm import near_duplicates as operator
from flowprofile.llm.arrays import RaggedArray
from flowprofile.llm.components import connected_components
from flowprofile.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicates,
)
from flowprofile.runtime import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    load_documents,
    split_words,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(
    docs: list[Doc], threshold_percent: int
) -> list[tuple]:
    shingle_sets = [(doc_id, shingle_set(text)) for doc_id, text in docs]
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if (
            100 * overlap
            >= threshold_percent * (len(shingles_a) + len(shingles_b) - overlap)
            and groups[a] is not groups[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_job_matches_brute_force(spark, small):
    expected = brute_force_duplicate_groups(load_documents(small), 85)
    assert_same_rows(collect_rows(jobs.near_duplicate_groups(spark, small)), expected)


@pytest.mark.parametrize("block_shingles", [200_000, 3_000])
def test_large_group_near_threshold_with_transitive_chain_and_edge_cases(
    spark, block_shingles
):
    rng = random.Random(0)
    original = generate_text(1, 200)
    texts = [
        replace_random_words(original, seed, rng.randint(0, 7)) for seed in range(120)
    ]
    texts += [
        replace_random_words(text, 1000 + seed, 1)
        for seed, text in enumerate(texts[:60])
    ]
    chain = [generate_text(2, 200)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], 2000 + seed, 3))
    texts += [*chain, "Two Words", "two\twords", "words two", "É", "é"]
    rng.shuffle(texts)
    docs = [*enumerate(texts), *edge_case_documents()]
    groups_df = near_duplicates(
        create_documents_df(spark, docs), block_shingles=block_shingles
    )
    assert_same_rows(collect_rows(groups_df), brute_force_duplicate_groups(docs, 80))


@pytest.mark.parametrize("tails, borderline", [([25], 0), (range(10, 40), 100)])
def test_documents_with_shared_template_skip_blockwise_comparison(
    spark, monkeypatch, tails, borderline
):
    """Only documents within a shingle or two of the threshold, and their candidate matches, may be compared blockwise."""
    template = generate_text(1, 150)
    docs = [
        (i, f"{template} {generate_text(i + 2, tails[i % len(tails)])}")
        for i in range(600)
    ]
    docs += [(1000 + i, replace_random_words(docs[i][1], i, 1)) for i in range(5)]
    captured_dfs = []
    original_block_pairs = operator._block_pairs
    monkeypatch.setattr(
        operator,
        "_block_pairs",
        lambda members_df: captured_dfs.append(members_df)
        or original_block_pairs(members_df),
    )
    groups_df = near_duplicates(create_documents_df(spark, docs), block_shingles=5_000)
    assert_same_rows(collect_rows(groups_df), brute_force_duplicate_groups(docs, 80))
    assert all(
        members_df.where("outer > 1").select("node").distinct().count() <= borderline
        for members_df in captured_dfs
    )


def test_exact_duplicate_rows_are_compared_once(spark, monkeypatch):
    text = generate_text(1, 200)
    captured_dfs = []
    original_confirm = operator._confirm
    monkeypatch.setattr(
        operator,
        "_confirm",
        lambda *args: captured_dfs.append(args[1]) or original_confirm(*args),
    )
    groups_df = near_duplicates(
        create_documents_df(
            spark, [(1, replace_random_words(text, 1, 1)), *[(2, text)] * 2_000]
        )
    )
    assert_same_rows(
        collect_rows(groups_df.select("doc_id", "component_id")),
        [(1, 1), *[(2, 1)] * 2_000],
    )
    assert {shingle_sets_df.count() for shingle_sets_df in captured_dfs} == {2}


def test_similarity_threshold_is_inclusive(spark):
    def build_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs = [
        (1, build_text("a", 100)),
        (2, build_text("a", 85)),
        (3, build_text("b", 100)),
        (4, build_text("b", 84)),
    ]
    groups_df = near_duplicates(
        create_documents_df(spark, docs), SimilarityConfig(0.85)
    )
    assert sorted(collect_rows(groups_df.select("doc_id", "component_id"))) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", 0)
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "kept")),
        [(i, "extra") for i in (2, 4, 5, 6, None)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_min_max_estimates_are_unbiased_with_lower_variance_than_minhash():
    n_pairs, set_size, overlap = 20_000, 4, 2
    values = mix64(np.arange(n_pairs * (2 * set_size - overlap))).reshape(n_pairs, -1)
    sets = RaggedArray(
        np.hstack([values[:, :set_size], values[:, -set_size:]]).ravel(),
        set_size * np.arange(2 * n_pairs + 1),
    )
    min_max = min_max_signatures(sets, 16)
    minhash = min_max_signatures(sets, 32)[:, :32]
    min_max_estimates, minhash_estimates = (
        (signatures[0::2] == signatures[1::2]).mean(axis=1)
        for signatures in (min_max, minhash)
    )
    assert min_max_estimates.mean() == pytest.approx(
        overlap / (2 * set_size - overlap), abs=0.003
    )
    assert min_max_estimates.var() < 0.9 * minhash_estimates.var()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(600), 600)
    edges = [
        *pairwise(nodes[:200]),
        *pairwise(nodes[200:400]),
        *((nodes[400], node) for node in nodes[400:]),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component[component] |= {node, component}
    assert nodes_by_component == {
        min(members): set(members)
        for members in (nodes[:200], nodes[200:400], nodes[400:])
    }
