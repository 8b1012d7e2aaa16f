import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlab.llm import queries
from rosterlab.llm.anchors import Segmenter
from rosterlab.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    keeps_extra_columns,
    numbered,
    generate_prose,
    collect_dicts,
)


def brute_force_dedup(rows, window):
    """Return the removed spans and kept bytes per doc_id, tracking every seen window in a set."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return result


def removals_by_doc_id(rows):
    return {
        row["doc_id"]: (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in rows
    }


@pytest.mark.parametrize("hash_copies", [True, False])
def test_removed_spans_match_brute_force_exactly(spark, hash_copies):
    passage = generate_prose(1, 60)
    article = generate_prose(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        article,
        article,
        *(apply_random_edits(article, seed, 12) for seed in range(8)),
    ]
    # Shared substrings of every length near the threshold, each in a different context.
    for n in range(90, 125):
        texts += [
            f"<{n}{generate_prose(n, 40)[:n]}{variant}>{generate_prose(variant, 9)}"
            for variant in (1, 2)
        ]
    texts += [
        f"{generate_prose(n, 8)} {passage[n % 50 :]} {generate_prose(-n, 8)}"
        for n in range(300, 700)
    ]
    texts += ["a" * 99, "a" * 100, "a" * 5000, "ab" * 80, "xyz é" * 300]
    texts += [
        passage[:70],
        passage[70:140],
        generate_prose(3, 150_000) + article[:700] + generate_prose(3, 300),
    ]
    # Short repeating patterns that cross block boundaries.
    texts += [
        "-" * 70_000 + "+" + "-" * 300,
        passage + "abc" * 25_000,
        ("=" * 70 + "|") * 1000,
    ]
    rows = numbered(texts)

    result = collect_dicts(
        remove_repeated_spans(documents(spark, rows), hash_copies=hash_copies)
    )

    assert removals_by_doc_id(result) == brute_force_dedup(rows, 100)
    assert len(result) == len(rows) and keeps_extra_columns(result)


@pytest.mark.parametrize("window", [2, 13, 30, 257])
def test_two_letter_alphabet_matches_brute_force_across_window_sizes(spark, window):
    rng = random.Random(window)
    source = "".join(rng.choices("ab", k=6 * window))

    def random_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * window)]

    rows = numbered(
        [
            "".join(random_substring() for _ in range(rng.randrange(5)))
            for _ in range(120)
        ]
    )
    result = collect_dicts(remove_repeated_spans(documents(spark, rows), window))
    assert removals_by_doc_id(result) == brute_force_dedup(rows, window)


def test_large_periodic_text_produces_few_segments_and_one_span(spark):
    texts = ["-" * 10**7, "abcde" * 2 * 10**6]
    batch = pa.record_batch({"doc": [0, 1], "version": [0, 0], "text": texts})
    assert sum(map(len, Segmenter(100)(batch))) < 3000
    assert removals_by_doc_id(
        collect_dicts(remove_repeated_spans(documents(spark, list(enumerate(texts)))))
    ) == {
        0: ([(1, 10**7)], b"-"),
        1: ([(5, 10**7)], b"abcde"),
    }


def test_handles_duplicate_rows_null_ids_and_character_boundaries(spark):
    shared = generate_prose(4, 30)
    other = generate_prose(5, 30)
    rows = [
        (1, f"é{shared}é"),
        (1, f"é{shared}é"),
        (2, f"©{shared}è!"),
        (2, other),
        (None, other),
    ]

    result = collect_dicts(
        remove_repeated_spans(documents(spark, rows), whole_characters=True)
    )

    assert len(result) == len(rows)
    assert {
        (row["doc_id"], row["text"], row["kept_bytes"].decode()) for row in result
    } == {
        (*rows[0], f"é{shared}é"),
        (*rows[2], "!"),
        (*rows[3], other),
        (*rows[4], ""),
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_spans(documents(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    removals = brute_force_dedup(zip(table["doc_id"], table["text"]), 100)
    expected = {
        doc_id: (
            len(kept_bytes) + sum(end - start for start, end in spans),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in removals.items()
    }
    result = queries.repeated_passages(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in result} == expected
