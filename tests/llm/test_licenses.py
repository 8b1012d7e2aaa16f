"""All license notices and SPDX tags in this file are synthetic test data and grant no license."""

import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlab.llm import queries
from rosterlab.llm.license_expressions import evaluate, to_postfix
from rosterlab.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_extra_columns,
    numbered,
    generate_prose,
    collect_dicts,
)

BASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_license_matches(text):
    words = re.findall(
        "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def labels_and_scores(spark, texts):
    result = collect_dicts(scan_licenses(documents(spark, numbered(list(texts)))))
    return {row["text"]: (row["labels"], round(row["score"], 9)) for row in result}


@pytest.mark.parametrize(
    ("infix", "postfix"),
    [
        ("a or b and c", "a b c and or"),
        ("( a or b ) and c", "a b or c and"),
        ("a and b with x or c", "a b x with and c or"),
        ("a or b or c", "a b or c or"),
        ("a then some prose and more", "a"),
        ("a and ( b or c", "a b c or and"),
        ("a and ( (", "a"),
        ("a ) or b", "a"),
        ("or a", ""),
    ],
)
def test_to_postfix_handles_precedence_parentheses_and_malformed_input(infix, postfix):
    assert to_postfix(infix.split()) == postfix.split()


@settings(max_examples=300, database=None)
@given(
    st.lists(st.sampled_from(["mit", "gpl-3.0", "x", "and", "or", "with", "(", ")"]))
)
def test_evaluate_returns_valid_score_or_none(tokens):
    result = evaluate(tokens)
    assert result is None or 0 <= result[0] <= 1


LICENSE_SCORES = {
    "mit": 0.9,
    "gpl-3.0": 0.6,
    "cc-by-nc-4.0": 0.2,
    "licenseref-x": 0.5,
    "proprietary": 0.0,
}
EXPRESSIONS = st.recursive(
    st.sampled_from(list(LICENSE_SCORES)),
    lambda inner: st.builds(
        "{} {} {}".format, inner, st.sampled_from(["and", "or"]), inner
    )
    | st.builds("( {} )".format, inner)
    | st.builds("{} with llvm-exception".format, inner),
)


def evaluate_by_recursive_descent(tokens, operators=("or", "and")):
    if operators:
        scores = [evaluate_by_recursive_descent(tokens, operators[1:])]
        while tokens[:1] == [operators[0]]:
            del tokens[0]
            scores.append(evaluate_by_recursive_descent(tokens, operators[1:]))
        return max(scores) if operators[0] == "or" else min(scores)
    score = LICENSE_SCORES.get(tokens.pop(0))
    if score is None:
        score = evaluate_by_recursive_descent(tokens)
        del tokens[0]
    while tokens[:1] == ["with"]:
        del tokens[:2]
        score = score and (3 * score + 1) / 4
    return score


@settings(max_examples=300, database=None)
@given(
    EXPRESSIONS,
    st.sampled_from(["", " or else", " with care", " and so on", " see mit"]),
)
def test_shunting_yard_matches_recursive_descent(expression, trailing_text):
    score, labels = evaluate((expression + trailing_text).split())
    assert score == pytest.approx(evaluate_by_recursive_descent(expression.split()))
    assert labels <= {"mit", "gpl", "cc-by-nc", "licenseref-x", "proprietary"}


def test_surrounding_prose_does_not_inflate_scores_or_add_labels(spark):
    tag = "SPDX-License-Identifier:"
    copyright_notice = "Copyright (c) 2020, Someone\nAll rights reserved."
    expected = {
        "All rights reserved. Do not copy or share. Icons: MIT License": (
            "mit,reserved",
            0.0,
        ),
        f"{tag} CC-BY-NC-4.0 or later": ("cc-by,cc-by-nc", 0.2),
        f"{tag} LicenseRef-Proprietary or contact sales": ("proprietary", 0.0),
        f"{tag} LicenseRef-Proprietary with no warranty": ("proprietary", 0.0),
        f"{tag} GPL-2.0 or later AND BUSL-1.1": ("busl,gpl", 0.2),
        f"{tag} is how such a tag begins": ("", 0.5),
        "CC BY-NC 4.0. Or the MIT License.": ("cc-by,cc-by-nc,mit", 0.2),
        "CC BY-NC, no copying or sharing, icons MIT License": (
            "cc-by,cc-by-nc,mit",
            0.2,
        ),
        "Mozilla Public License, v. 2.0, or the MIT License": ("mit,mpl", 0.9),
        f"{copyright_notice}\n\nRedistribution and use in source and binary forms": (
            "bsd,reserved",
            0.9,
        ),
        f"{copyright_notice}\n{tag} Apache-2.0": ("apache,reserved", 0.9),
        f"{copyright_notice} Icons: MIT License": ("mit,reserved", 0.0),
        "This is not released into the public domain.": ("", 0.5),
        "It isn’t covered by the MIT License.": ("", 0.5),
        "Why not? Released under the MIT License.": ("mit", 0.9),
    }
    assert labels_and_scores(spark, expected) == expected


def test_deeply_nested_expression_evaluates_quickly():
    start = time.process_time()
    _, labels = evaluate(
        token for n in range(50_000) for token in (f"licenseref-x{n}", "or", "(")
    )
    assert len(labels) == 50_000 and time.process_time() - start < 5


def test_detects_spdx_tags_and_license_notices(spark):
    expected = {
        "// SPDX-License-Identifier: MIT OR GPL-2.0-or-later\nand more": (
            "gpl,mit",
            0.9,
        ),
        "é /* SPDX-License-Identifier: (CC0-1.0 OR MIT) AND MPL-2.0 */": (
            "cc0,mit,mpl",
            0.7,
        ),
        "SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0": ("gpl", 0.7),
        "SPDX-License-Identifier: LicenseRef-Own": ("licenseref-own", 0.5),
        "SPDX-License-Identifier:\nMIT": ("", 0.5),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 0.2),
        "the GNU Lesser General Public License": ("gpl,lgpl", 0.7),
        "under the General Public License or, at your option, the MIT License": (
            "gpl,mit",
            0.9,
        ),
        "General Public License 3 or later. Icons: MIT License": ("gpl,mit", 0.6),
        "Apache License. All rights reserved.": ("apache,reserved", 0.0),
        "Wir sind mit dabei, und permit licenses.": ("", 0.5),
    }
    assert labels_and_scores(spark, expected) == expected


def test_license_name_inside_spdx_tag_is_not_scored_separately(spark):
    tag = "SPDX-License-Identifier:"
    expected = {
        f"{tag} MIT OR CC-BY-NC-4.0": ("cc-by,cc-by-nc,mit", 0.9),
        f"{tag} (CC-BY-NC-4.0 AND MIT) OR 0BSD": ("0bsd,cc-by,cc-by-nc,mit", 1.0),
        f"{tag} MIT OR CC-BY-NC-4.0\nPhotos: CC BY-ND": (
            "cc-by,cc-by-nc,cc-by-nd,mit",
            0.3,
        ),
        f"{tag} MIT All rights reserved": ("mit,reserved", 0.0),
        f"{tag} LicenseRef-Proprietary": ("proprietary", 0.0),
    }
    assert labels_and_scores(spark, expected) == expected


def test_detects_common_license_wording_variants(spark):
    expected = {
        "Creative Commons Attribution-Non-Commercial 4.0": ("cc-by-nc", 0.2),
        "Creative Commons Attribution-NoDerivs 3.0": ("cc-by-nd", 0.3),
        "Creative Commons Attribution-NonCommercial-No Derivative Works": (
            "cc-by-nc-nd",
            0.1,
        ),
        "Creative Commons Attribution-Share Alike 3.0": ("cc-by-sa", 0.6),
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": ("cc-by-nc-sa", 0.2),
        "the GNU Lesser General Public Licence": ("lgpl", 0.7),
        "under GPLv3 or the MIT Licence": ("gpl,mit", 0.9),
    }
    assert labels_and_scores(spark, expected) == expected


def test_base_phrases_match_brute_force_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "cc cc by by CC_BY\ncc-by", "écc by cc by2 cc\xa0by"]
    texts += [
        "ALL\x7frights…reserved",
        f"cc by {generate_prose(0, 100_000)} all, rights; reserved",
    ]
    rows = numbered(texts)
    rows += [rows[-2], (None, "General Public License")]

    result = collect_dicts(scan_licenses(documents(spark, rows)))

    assert len(result) == len(rows) and keeps_extra_columns(result)
    assert all(
        row.items() >= brute_force_license_matches(row["text"]).items()
        for row in result
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    findings = {
        row["doc_id"]: row
        for row in collect_dicts(queries.license_findings(spark, data_dir))
    }
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        row = findings[doc["doc_id"]]
        assert row.items() >= brute_force_license_matches(doc["text"]).items()
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
