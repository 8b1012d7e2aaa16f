import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rosterlab.llm import queries
from rosterlab.llm.collocations import (
    FrequentPhrases,
    collocations,
    frequent_phrases,
    rank_collocations,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def count_phrases(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(length)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(rows, min_count, limit, max_words=4):
    counts = count_phrases(rows, max_words)
    totals = Counter()
    ranked = []
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + bool(start))
        if 100 * count >= 80 * counts[lang, words[start:end]]
    }
    for lang, total in totals.items():
        scored = []
        for key, count in candidates.items():
            if key[0] == lang and key not in subsumed:
                words = key[1]
                splits = [(words[:i], words[i:]) for i in range(1, len(words))]
                split_counts = [
                    (counts[lang, left], counts[lang, right]) for left, right in splits
                ]
                weakest_split = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                score = 2_000_000 * count // sum(weakest_split)
                scored.append((-score, -count, b" ".join(words), weakest_split))
        ranked += [
            (lang, rank, phrase.decode(), -count, *weakest_split, total, -score)
            for rank, (score, count, phrase, weakest_split) in enumerate(
                sorted(scored)[:limit], 1
            )
        ]
    return sorted(ranked)


def make_corpus(spark, rows):
    texts = [(i % 5 or None, text) for i, (_, text) in enumerate(rows)]
    return documents(spark, texts, lang=[lang for lang, _ in rows])


def collect_top_collocations(frequent, limit):
    columns = "lang rank phrase count left_count right_count n_in_lang score".split()
    return sorted(
        map(
            tuple,
            rank_collocations(collocations(frequent), limit).select(columns).collect(),
        )
    )


def random_rows(seed):
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "～",
        "🙂",
        "x\xa0y",
        "new york",
        "new york city hall",
    ]
    separators = [" "] * 30 + [*"\t.,;:!?\n\v\f\r", "  ", " , "]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(250)
    )
    rows = [
        (rng.choice(["en", "en", "de", "", "und", None]), text.strip())
        for text in texts
    ]
    return (
        rows
        + [("fr", text) for text in EDGE_CASE_TEXTS * 3]
        + [("la", "la " * 300), ("none", None)]
    )


@pytest.mark.parametrize(
    ("block_size", "in_one_pass"), [(2, 10**7), (50, 500), (1 << 18, 10**7)]
)
def test_frequent_phrases_match_brute_force_counts(
    spark, monkeypatch, block_size, in_one_pass
):
    monkeypatch.setattr("rosterlab.llm.collocations._ENTRIES_IN_ONE_PASS", in_one_pass)
    rows = random_rows(block_size)
    frequent = frequent_phrases(
        make_corpus(spark, rows), 3, max_words=5, block_size=block_size
    )
    assert sorted(row[:4] for row in frequent.phrases.collect()) == sorted(
        (lang, b" ".join(words).decode(), len(words), count)
        for (lang, words), count in count_phrases(rows, 5).items()
        if count >= 3
    )


def test_ranking_matches_brute_force(any_spark):
    rows = random_rows(0)
    frequent = frequent_phrases(make_corpus(any_spark, rows), min_count=2)
    assert collect_top_collocations(frequent, 150) == brute_force_collocations(
        rows, 2, 150
    )


def test_ranking_matches_hand_computed_example(spark):
    rows = [
        ("en", "New York City. " * 4 + "new york, new ideas, york"),
        ("en", "ha ha ha ha ha"),
    ]
    assert collect_top_collocations(
        frequent_phrases(make_corpus(spark, rows), min_count=4), 10
    ) == [
        ("en", 1, "ha ha", 4, 5, 5, 22, 800_000),
        ("en", 2, "new york city", 4, 6, 4, 22, 800_000),
    ]


def test_counts_phrases_in_very_long_segment(spark):
    frequent = frequent_phrases(make_corpus(spark, [("en", "to be " * 400_000)]))
    counts = {row.phrase: row["count"] for row in frequent.phrases.collect()}
    assert len(counts) == 8 and frequent.totals.first().n_in_lang == 800_000
    assert [
        400_000 - counts[phrase] for phrase in ("to be", "to be to be", "be to be to")
    ] == [0, 1, 2]


def test_scores_are_exact_beyond_64_bits(spark):
    max_int64 = 2**63 - 1
    row = "en", "a b", 2, max_int64 - 1, [max_int64], [max_int64]
    count_fields = "count BIGINT, left_counts ARRAY<BIGINT>, right_counts ARRAY<BIGINT>"
    frequent = FrequentPhrases(
        spark.createDataFrame(
            [row], f"lang STRING, phrase STRING, n_words INT, {count_fields}"
        ),
        spark.createDataFrame([("en", max_int64)], "lang STRING, n_in_lang BIGINT"),
    )
    assert collocations(frequent).first().score == 999_999


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.range(2).selectExpr("'en' AS lang", "string(X'61FF2062') AS text")
    assert [
        row[2]
        for row in collect_top_collocations(frequent_phrases(docs_df, min_count=2), 5)
    ] == ["a� b"]


def test_empty_input_returns_no_rows(spark):
    assert collect_top_collocations(frequent_phrases(make_corpus(spark, [])), 10) == []


def test_top_collocations_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    result_df = queries.top_collocations(spark, data_dir)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    expected = brute_force_collocations(
        [(doc["lang"], doc["text"]) for doc in docs], 30, 2000
    )
    assert sorted(map(tuple, result_df.collect())) == expected
