import random
from collections import Counter

import pytest

from rosterlab.llm import definitions, queries
from rosterlab.llm.line_dedup import remove_boilerplate
from tests.llm.corpora import (
    assert_equals_sql,
    documents,
    keeps_extra_columns,
    collect_dicts,
)


def run_line_dedup(spark, rows, **options):
    docs = documents(spark, rows, source=[row[2] for row in rows])
    result = collect_dicts(remove_boilerplate(docs, **options))
    assert keeps_extra_columns(result)
    return Counter(
        (row["doc_id"], row["text"], row["n_removed_lines"]) for row in result
    )


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "own\nSubscribe\n\nSubscribe", "a"),
        (2, " Subscribe\r\n\nhouse style", "b"),
        (3, "Subscribe", "c"),
        (3, "Subscribe", "c"),
        (3, "two sites\nSubscribe\n", "c"),
        (None, "two sites\nSubscribe", None),
        (4, "two sites", "a"),
        (5, None, "a"),
        (6, "", "b"),
        (7, "Subscribe\nhouse style\n" * 50_000, "b"),
    ]
    assert run_line_dedup(spark, rows, min_sites=3) == Counter(
        [
            (1, "own\n", 2),
            (2, "\nhouse style", 1),
            (3, "", 1),
            (3, "", 1),
            (3, "two sites\n", 1),
            (None, "two sites", 1),
            (4, "two sites", 0),
            (5, None, 0),
            (6, "", 0),
            (7, "house style\n" * 50_000, 50_000),
        ]
    )


def test_keep_first_preserves_lines_in_lowest_doc_id(spark):
    rows = [(None, "news", "a"), (9, "news", "b"), (4, "news", "c")]
    expected = Counter([(None, "", 1), (9, "", 1), (4, "news", 0)])
    assert run_line_dedup(spark, rows, min_sites=2, keep_first=True) == expected


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [100, *range(590, 611), 1500]

    def make_text(site, site_count_limit):
        return "\n".join(
            f"on {n} sites" for n in site_counts if site < n < site_count_limit
        )

    rows = [(site, make_text(site, 2000), f"site {site}") for site in range(1500)]
    result = run_line_dedup(spark, rows, min_sites=600, sketch_bits=8)
    assert {row[:2] for row in result} == {
        (site, make_text(site, 600)) for site in range(1500)
    }


@pytest.mark.parametrize("keep_first", [False, True])
def test_random_documents_match_brute_force(spark, keep_first):
    rng = random.Random(0)
    sites = [None, *"aaaaaabcdefgh"]
    lines = [f"{pad}line {n}{pad}" for n in range(120) for pad in ("", " ", "\r")] + [
        "",
        " ",
    ] * 9
    texts = ("\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(250))
    rows = [(doc_id, text, rng.choice(sites)) for doc_id, text in enumerate(texts)]

    def should_remove(line, doc_id):
        matching_rows = [
            row for row in rows if line in map(str.strip, row[1].split("\n"))
        ]
        is_exempt = keep_first and doc_id == matching_rows[0][0]
        return (
            line
            and len({site for *_, site in matching_rows} - {None}) >= 5
            and not is_exempt
        )

    assert run_line_dedup(spark, rows, keep_first=keep_first) == Counter(
        (doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(retained_lines))
        for doc_id, text, _ in rows
        for retained_lines in [
            [
                line
                for line in text.split("\n")
                if not should_remove(line.strip(), doc_id)
            ]
        ]
    )


def test_empty_input(spark):
    assert not run_line_dedup(spark, [])


def test_sample_corpus_matches_sql(spark, data_dir):
    result = queries.texts_without_boilerplate(spark, data_dir)
    assert_equals_sql(result, definitions.TEXTS_WITHOUT_BOILERPLATE, data_dir)
