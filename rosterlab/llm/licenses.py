"""Detect licence tags and notices in texts, and score how freely each text may be reused.

All phrases are matched in a single Aho-Corasick pass over a text's words. Words are runs of ASCII
alphanumerics and non-ASCII characters, with A-Z lowercased, so `CC-BY` normalizes to `cc by`.
"""

import re
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import product
from typing import Any, NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rosterlab.llm.documents import output_columns
from rosterlab.llm.license_expressions import (
    UNKNOWN_SCORE,
    evaluate,
    take_known_tokens,
    to_postfix,
)
from rosterlab.llm.runtime import prepare_executors

# Phrases for which every occurrence is counted, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Additional notice phrases, mapped to their licence families.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "bsd style license": "bsd",
    "cc0": "cc0",
    "creative commons zero": "cc0",
    "creativecommons org publicdomain mark": "public-domain",
    "creativecommons org publicdomain zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "proprietary and confidential": "proprietary",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

# Prefixes of Creative Commons licence names and URLs, and the variants of each condition.
_CREATIVE_COMMONS_PHRASES = {
    "cc-by": [
        "cc by",
        "creative commons attribution",
        "creativecommons org licenses by",
    ],
    "nc": ["nc", "noncommercial", "non commercial"],
    "nd": [
        "nd",
        "noderivatives",
        "no derivatives",
        "noderivs",
        "no derivs",
        "no derivative works",
    ],
    "sa": ["sa", "sharealike", "share alike"],
}


def _build_phrase_labels() -> dict[str, str]:
    """Map phrases to labels, expanding CC and GNU variants and license/licence spellings."""
    labels = BASE_PHRASES | NOTICE_PHRASES
    for commercial_terms, derivative_terms in product(
        [[], ["nc"]], [[], ["nd"], ["sa"]]
    ):
        parts = ["cc-by", *commercial_terms, *derivative_terms]
        variants = map(" ".join, product(*map(_CREATIVE_COMMONS_PHRASES.get, parts)))
        labels |= dict.fromkeys(variants, "-".join(parts))
    for name in ("agpl", "gpl", "lgpl"):
        variants = f"gnu {name}", f"gnu org licenses {name}", f"{name}v2", f"{name}v3"
        labels |= dict.fromkeys(variants, name)
    return labels | {
        phrase.replace("license", "licence"): name for phrase, name in labels.items()
    }


_SPDX_TAG = "spdx license identifier"
_LABELS = _build_phrase_labels()
_WORD_BYTES = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)
_EXPRESSION_TOKEN = re.compile(
    rb"[ \t:]*([()]|[a-z0-9]+(?:[.-][a-z0-9]+)*\+?)(?: or (?:any )?later(?: version)?)?",
    re.IGNORECASE,
)

# Filler words allowed before or after a licence name. Any other word starts a new topic.
_FILLERS = (
    "a alternatively an any are at available by choice code covered distributed either file gnu "
    "governed international is it later licence license licensed of only option program published "
    "released software source terms the this under unported use v version work your"
).split()
_FILLER_PATTERN = (
    rf"(?: (?:{'|'.join(_FILLERS)}|v?\d+|or(?= later| any later))(?![^ ])){{0,12}}"
)
# Match the text between alternatives, between a copyright line and its licence grant, and before a
# negated notice, respectively.
_ALTERNATIVE = re.compile(
    rf"{_FILLER_PATTERN} or(?! later| any later){_FILLER_PATTERN}"
)
_LEAD_IN = re.compile(_FILLER_PATTERN)
_NEGATION = re.compile(
    rf" (?:not|never|no longer|(?:is|are|was|were)n(?: |\S+)t){_FILLER_PATTERN}$"
)
_COPYRIGHT = re.compile(f" (?:copyright|c) |{'©'.encode().decode('latin-1')}")
_SENTENCE_END = re.compile(rb"[!?;]|\.[\"')]*\s+[^\s\d]|\n[^\S\n]*\n")
_LOOK_BACK = 120

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
    }
)


class _Match(NamedTuple):
    """A matched phrase, the offsets of its surrounding spaces, and the index of its first word."""

    phrase: str
    start: int
    end: int
    word: int

    @property
    def last_word(self) -> int:
        return self.word + self.phrase.count(" ")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add licence detection columns to `docs` without a shuffle.

    `n_base` counts occurrences of `BASE_PHRASES` among the `n_words` words; `first_word` and
    `last_word` are the starting word indices of the first and last occurrence, or null.
    `base_labels` and `labels` are sorted and comma-separated; the latter also includes notices and
    SPDX tags. `score` is that of the strictest licence statement, or 0.5 if there is none, as for a
    null or empty text.

    Notices joined by "or" within a sentence form one statement. Negated notices are ignored, as is
    "all rights reserved" in a copyright line that is directly followed by a licence grant.

    Each row is scanned in full and independently, so ids, duplicates and long texts need no special
    handling. Empty input returns no rows.
    """
    prepare_executors(docs.sparkSession)
    findings = _scan_column("docs.text")
    new_columns = {field.name: findings[field.name] for field in _FINDINGS_TYPE}
    return docs.alias("docs").select(output_columns(docs, new_columns))


@arrow_udf(from_arrow_type(_FINDINGS_TYPE))
def _scan_column(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_scan(text.as_py() or b"") for text in texts.cast(pa.binary())], _FINDINGS_TYPE
    )


def _scan(text: bytes) -> dict[str, Any]:
    words = text.translate(_WORD_BYTES).split()
    interpreter = _MatchInterpreter(
        text, b" ".join([b"", *words, b""]).decode("latin-1")
    )
    base_matches = [
        match for match in interpreter.matches if match.phrase in BASE_PHRASES
    ]
    base_labels = {BASE_PHRASES[match.phrase] for match in base_matches}
    statements = list(map(evaluate, interpreter.expressions()))
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": base_matches[0].word if base_matches else None,
        "last_word": base_matches[-1].word if base_matches else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(
            sorted(base_labels.union(*(labels for _, labels in statements)))
        ),
        "score": min((score for score, _ in statements), default=UNKNOWN_SCORE),
    }


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*_LABELS, _SPDX_TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _find_matches(normalized_text: str) -> Iterator[_Match]:
    """Yield all phrase matches ordered by start offset, longest first on ties."""
    hits = (
        (end - len(phrase) - 1, -end, phrase)
        for end, phrase in _build_automaton().iter(normalized_text)
    )
    word_index = prev_start = 0
    for start, negated_end, phrase in sorted(hits):
        word_index = word_index + normalized_text.count(" ", prev_start, start)
        prev_start = start
        yield _Match(phrase, start, -negated_end, word_index)


class _MatchInterpreter:
    """Builds licence expressions from a text's `matches`, using its raw and normalized forms."""

    def __init__(self, text: bytes, normalized_text: str) -> None:
        self._text, self._spaced = text, normalized_text
        self.matches = list(_find_matches(normalized_text))

    def expressions(self) -> list[list[str]]:
        """Return the expression tokens for each licence statement."""
        expressions, previous = [], None
        for match, tokens in self._mentions():
            if previous and self._grants_after_copyright(previous, match):
                expressions[-1] = tokens
            elif previous and self._are_alternatives(previous, match):
                expressions[-1] += ["or", *tokens]
            else:
                expressions.append(tokens)
            previous = match
        return expressions

    def _mentions(self) -> Iterator[tuple[_Match, list[str]]]:
        """Yield SPDX tags and notices with their tokens, skipping nested or negated matches."""
        last_consumed = -1
        for match in self.matches:
            if match.last_word <= last_consumed:
                continue
            last_consumed = match.last_word
            if match.phrase == _SPDX_TAG:
                tokens = list(
                    take_known_tokens(
                        _tokenize_expression(self._text, self._word_ends[last_consumed])
                    )
                )
                if expression := " ".join(to_postfix(tokens)):
                    last_consumed += len(
                        expression.encode().translate(_WORD_BYTES).split()
                    )
                    yield match, tokens
            elif not self._is_denied(match):
                yield match, [_LABELS[match.phrase]]

    def _grants_after_copyright(self, first: _Match, second: _Match) -> bool:
        return bool(
            _LABELS.get(first.phrase) == "reserved"
            and _LEAD_IN.fullmatch(self._spaced, first.end, second.start)
            and _COPYRIGHT.search(
                self._spaced, max(0, first.start - _LOOK_BACK), first.end
            )
        )

    def _are_alternatives(self, first: _Match, second: _Match) -> bool:
        return bool(
            all(
                _LABELS.get(match.phrase) not in (None, "reserved")
                for match in (first, second)
            )
            and _ALTERNATIVE.fullmatch(self._spaced, first.end, second.start)
            and self._in_one_sentence(first.last_word, second.word)
        )

    def _is_denied(self, match: _Match) -> bool:
        negation = _NEGATION.search(
            self._spaced, max(0, match.start - _LOOK_BACK), match.start
        )
        return bool(negation) and self._in_one_sentence(
            match.word - negation[0].count(" "), match.word
        )

    def _in_one_sentence(self, start_word: int, end_word: int) -> bool:
        return not _SENTENCE_END.search(
            self._text, self._word_ends[start_word], self._word_ends[end_word]
        )

    @cached_property
    def _word_ends(self) -> list[int]:
        return [
            word.end()
            for word in re.finditer(rb"[^ ]+", self._text.translate(_WORD_BYTES))
        ]


def _tokenize_expression(text: bytes, offset: int) -> Iterator[str]:
    while token := _EXPRESSION_TOKEN.match(text, offset):
        yield token[1].decode().lower()
        offset = token.end()
