import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlab.llm import queries
from rosterlab.llm.quality import (
    RULES,
    expectation_maximisation,
    score_quality,
    filter_by_quality,
)
from rosterlab.llm.text_signals import compute_text_signals
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_extra_columns,
    numbered,
    generate_prose,
    collect_dicts,
)


def compute_reference_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def generate_corrupted_text(seed):
    """Generate synthetic text with one of four corruption types, selected by the seed."""
    words = generate_prose(seed, 120).split()
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é#", "a b a b a ", *" \n\n\t\r\v\f\xa0\x1c<"]
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=4
    )
)
def test_text_signals_match_reference_counts(texts):
    result = compute_text_signals.func(pa.array(texts, pa.string())).to_pylist()
    for signals, text in zip(result, texts, strict=True):
        assert signals.items() >= compute_reference_counts(text).items()


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.8, 0.45])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )

    model = expectation_maximisation(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )

    assert abs(model.good_share - 0.7) < 0.02
    assert np.allclose(model.accuracy_on_good, accuracy_on_good, atol=0.02)
    assert np.allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.02)


def test_filter_drops_low_quality_text_but_tolerates_one_failed_rule(spark, capsys):
    repeated_line_text = "\n".join(
        f"{generate_prose(seed, 40)}\nSee below." for seed in range(12)
    )
    good_texts = [
        *(generate_prose(seed, 12 + seed) for seed in range(150)),
        repeated_line_text,
        generate_prose(0, 150_000),
    ]
    rows = numbered(
        [*good_texts, *map(generate_corrupted_text, range(40)), *EDGE_CASE_TEXTS]
    )
    docs = documents(
        spark,
        [
            *rows,
            rows[0],
            (None, good_texts[1]),
            (rows[0][0], generate_corrupted_text(1)),
        ],
    )

    retained_rows = collect_dicts(result := filter_by_quality(docs))

    result.explain()
    assert "Exchange hash" not in capsys.readouterr().out
    assert Counter(row["text"] for row in retained_rows) == Counter(
        [*good_texts, *good_texts[:2]]
    )
    assert keeps_extra_columns(retained_rows)
    predictions = {row["doc_id"]: row for row in collect_dicts(score_quality(docs))}
    assert predictions[rows[150][0]]["objections"] == "lines"


def test_rules_accept_non_latin_scripts_and_elisions(spark):
    texts = [
        "Вчера вечером мы долго гуляли по старому городу и говорили о книгах, которые прочитали "
        "летом. Потом начался дождь, и нам пришлось спрятаться в маленьком кафе возле моста.",
        "कल शाम हम पुराने शहर में देर तक घूमते रहे और किताबों की बात करते रहे। "
        "फिर बारिश शुरू हुई और हमें पुल के पास एक छोटे कैफ़े में रुकना पड़ा।",
        "L'homme qu'on a vu aujourd'hui n'est pas celui-là, c'est-à-dire qu'il n'a jamais été "
        "l'ami d'Anne. J'ai dit qu'elle s'en irait peut-être l'après-midi.",
        "\n".join(
            f"第{n}天，我们沿着河边散步，谈起了夏天读过的书和远方的朋友。"
            for n in range(25)
        ),
        "\n".join(
            f"วันที่{n}เราเดินเล่นริมแม่น้ำและคุยกันเรื่องหนังสือ" for n in range(60)
        ),
        " ".join(f"“{generate_prose(seed, 9).replace('.', '')}.”" for seed in range(8)),
    ]
    rows = numbered(
        [
            *texts,
            *(generate_prose(seed, 80) for seed in range(100)),
            *map(generate_corrupted_text, range(20)),
        ]
    )
    predictions = {
        row["doc_id"]: row
        for row in collect_dicts(score_quality(documents(spark, rows)))
    }
    for doc_id, text in rows[: len(texts)]:
        assert (
            predictions[doc_id]["kept"] and not predictions[doc_id]["objections"]
        ), text


def test_keeps_all_clean_documents_and_handles_empty_input(spark):
    clean_rows = numbered(
        [generate_prose(seed, 10 + seed % 200) for seed in range(600)]
    )
    assert filter_by_quality(documents(spark, clean_rows)).count() == len(clean_rows)
    assert score_quality(documents(spark, [])).collect() == []


def test_sample_corpus_predictions_match_held_out_labels(spark, data_dir):
    predictions = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_predictions(spark, data_dir))
    }
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        prediction = predictions[row["doc_id"]]
        counts = compute_reference_counts(row["text"])
        base_failed = (
            counts["n_words"] < 10
            or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
        )
        assert prediction.items() >= {**counts, "base_failed": base_failed}.items()
        assert not (base_failed and prediction["kept"])

    is_correct = [
        predictions[label["doc_id"]]["kept"] == label["quality"]
        for label in pq.read_table(f"{data_dir}/labels.parquet").drop_null().to_pylist()
        if not predictions[label["doc_id"]]["base_failed"]
    ]
    assert np.mean(is_correct) > 0.99
