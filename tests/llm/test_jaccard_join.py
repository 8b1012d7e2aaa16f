import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from rosterlab.llm import definitions, jaccard_join, queries
from rosterlab.llm.covering import Cover
from rosterlab.llm.jaccard_join import (
    Similarity,
    deduplicate_similar,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    apply_random_edits,
    keeps_extra_columns,
    numbered,
    generate_prose,
    collect_dicts,
)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def all_links(shingle_sets, threshold_percent):
    return {
        (a, b): intersection_size / union_size
        for a, b in combinations(sorted(shingle_sets), 2)
        if (intersection_size := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * intersection_size
        >= threshold_percent
        * (
            union_size := len(shingle_sets[a])
            + len(shingle_sets[b])
            - intersection_size
        )
    }


def brute_force_clusters(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.n_words) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in all_links(shingle_sets, similarity.percent):
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def make_near_duplicates():
    """Build rows with near-duplicates around the threshold, a chain of edits, and edge cases."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        "É",
        "é",
        "a a a a a a",
        "a " * 9,
    ]
    for seed in range(12):
        original = generate_prose(seed, 40 + 30 * seed)
        texts += [
            apply_random_edits(original, 100 * seed + n, 1 + n * seed // 12)
            for n in range(12)
        ]
        texts += [
            original[: len(original) * percent // 100] for percent in (70, 82, 90)
        ]
    chain = [generate_prose(50, 200)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], 5000 + step, 3))
    long_text = generate_prose(60, 60_000)
    return numbered([*texts, *chain, long_text, apply_random_edits(long_text, 1, 500)])


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(4, 85)])
def test_groups_match_brute_force(spark, similarity):
    rows = make_near_duplicates()
    result = find_similar_groups(documents(spark, rows), similarity).collect()
    assert sorted(map(tuple, result)) == brute_force_clusters(rows, similarity)


def test_finds_links_missed_by_star_pairs_in_dense_sets(cramped):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(22)]
    rows = numbered(
        [" ".join(rng.sample(words, rng.randint(5, 12))) for _ in range(300)]
    )
    similarity = Similarity(1, 66)
    result = find_similar_groups(
        documents(cramped, rows), similarity, n_fragments=3
    ).collect()
    assert sorted(map(tuple, result)) == brute_force_clusters(rows, similarity)


def test_pairs_include_all_links_between_distinct_sets(spark):
    rows = make_near_duplicates()
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    canonical_ids = {
        shingle_set or doc_id: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
    }
    members = {
        doc_id: canonical_ids[shingle_set or doc_id]
        for doc_id, shingle_set in shingle_sets.items()
    }

    result = find_similar_pairs(documents(spark, rows))

    assert dict(result.members.collect()) == members
    links = {(a, b): jaccard for a, b, jaccard in result.links.collect()}
    assert links == all_links(
        {doc_id: shingle_sets[doc_id] for doc_id in members.values()}, 80
    )


def test_large_groups_generate_few_candidate_pairs_per_document(spark, monkeypatch):
    original = generate_prose(7, 300)
    base_words = generate_prose(8, 60).split()
    candidate_counts = []
    near_duplicates = [
        apply_random_edits(original, seed, 1 + seed % 3) for seed in range(1500)
    ]
    near_misses = [
        " ".join([*base_words[:n], f"x{n}", *base_words[n + 1 :]])
        for n in range(5, 55, 5)
    ]
    rows = numbered(near_duplicates + [original] * 500 + near_misses)
    original_links = jaccard_join._FragmentIndex.links

    def links_spy(index, pairs):
        candidate_counts.append(index.candidates(pairs).count())
        return original_links(index, pairs)

    monkeypatch.setattr(jaccard_join._FragmentIndex, "links", links_spy)
    component_ids = {
        row.component_id
        for row in find_similar_groups(documents(spark, rows)).collect()
    }

    assert component_ids == {
        min(rows[:2000])[0],
        *(doc_id for doc_id, _ in rows[2000:]),
    }
    assert sum(candidate_counts) < 10 * len(rows)


@pytest.mark.parametrize("percent", [40, 80, 85, 100])
def test_sets_at_threshold_share_covering_key(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 250), 100_000]:
        cover = Cover(percent, bits=int(rng.integers(1, 9)))
        elements = rng.integers(-(2**63), 2**63, union_size)
        n_different = union_size * (100 - percent) // 100
        n_only_in_smaller = rng.integers(n_different // 2 + 1)
        smaller, larger = (
            elements[: union_size - n_different + n_only_in_smaller],
            elements[n_only_in_smaller:],
        )
        own_keys = np.concatenate(
            [keys for keys, is_own in cover.keys(smaller) if is_own]
        )
        assert any(np.isin(keys, own_keys).any() for keys, _ in cover.keys(larger))


def make_templated_pages(n_pages):
    """Return (slot values, rows) for 120-word pages where every tenth word takes one of eight values."""
    slots = np.random.default_rng(n_pages).integers(8, size=(n_pages, 12))
    slots[1:200:2, 2:] = slots[:200:2, 2:]
    template = " ".join("v{}" if n % 10 == 5 else f"w{n}" for n in range(120))
    return slots, list(enumerate(template.format(*values) for values in slots))


def test_join_size_scales_near_linearly_for_templated_pages(spark, monkeypatch):
    original_salted_join = jaccard_join.salted_join
    join_sizes = []

    def salted_join_spy(*args):
        joined = original_salted_join(*args)
        join_sizes.append(joined.count())
        return joined

    monkeypatch.setattr(jaccard_join, "salted_join", salted_join_spy)
    for n_pages in (2000, 8000):
        slots, rows = make_templated_pages(n_pages)
        # Each slot is in four of the 117 shingles, so linked pages differ in at most two slots.
        component_ids = np.arange(n_pages)
        for values in slots:
            linked_ids = component_ids[(slots != values).sum(axis=1) <= 2]
            component_ids[np.isin(component_ids, linked_ids)] = linked_ids.min()
        result = find_similar_groups(documents(spark, rows), Similarity(4, 85)).orderBy(
            "doc_id"
        )
        assert [row.component_id for row in result.collect()] == component_ids.tolist()
    assert join_sizes[1] <= 6 * join_sizes[0] and join_sizes[1] < 100 * 8000, join_sizes


def test_dense_group_just_below_threshold_still_joins_on_ngrams(spark, monkeypatch):
    original = generate_prose(9, 120)
    original_hub_pairs = jaccard_join._hub_pairs
    min_grams = []
    rows = numbered(
        [
            apply_random_edits(original, seed, 4).replace(f"edit{seed}", "x")
            for seed in range(900)
        ]
    )
    original_for_crowd = Cover.for_crowd
    cover_calls = []

    def hub_pairs_spy(hubs, *args):
        min_grams.append(hubs.groupBy().min("gram").first()[0])
        return original_hub_pairs(hubs, *args)

    monkeypatch.setattr(jaccard_join, "_SMALL_CROWD", 8)
    monkeypatch.setattr(jaccard_join, "_hub_pairs", hub_pairs_spy)
    monkeypatch.setattr(
        Cover,
        "for_crowd",
        lambda *args: cover_calls.append(args) or original_for_crowd(*args),
    )
    result = find_similar_groups(documents(spark, rows)).collect()

    assert sorted(map(tuple, result)) == brute_force_clusters(rows, Similarity())
    assert cover_calls and min_grams[0] >= 0


def test_deduplicate_keeps_one_row_per_group(spark):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2, 200)
    text_c = generate_prose(3, 200)
    expected = [(1, text_a), (2, text_b), (None, text_c), (5, None), (6, None), (7, "")]
    duplicates = [
        (1, text_a),
        (2, apply_random_edits(text_a, 1, 1)),
        (None, text_b),
        (9, text_a.upper()),
    ]

    result = collect_dicts(deduplicate_similar(documents(spark, duplicates + expected)))

    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert keeps_extra_columns(result)


def test_empty_input(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_sql_and_brute_force(spark, data_dir):
    result = queries.near_duplicate_groups(spark, data_dir)
    assert_equals_sql(result, definitions.NEAR_DUPLICATE_GROUPS, data_dir)
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(
        list(zip(table["doc_id"], table["text"])), Similarity(4, 85)
    )
    assert sorted(map(tuple, result.collect())) == expected
