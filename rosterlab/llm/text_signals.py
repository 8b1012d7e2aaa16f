"""Vectorised text statistics used by the quality rules.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are not counted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from rosterlab.llm.arrays import (
    ODD_MULTIPLIER,
    Words,
    mix_hash,
    occurrences,
    lengths_to_offsets,
    run_starts,
    split_words,
    text_slices,
    to_utf8_buffers,
)

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines",
    "n_distinct_words": "different words",
    "n_stutters": "words equal to the word before",
    "n_plain_words": "words of letters, with inner hyphens or apostrophes and punctuation around",
    "n_non_latin_words": "plain words without any Latin letter",
    "n_unspaced_words": "words with a letter of a script that is written without spaces",
    "n_upper_words": "words without lower-case letters but with capitals",
    "n_stop_words": "words among STOP_WORDS",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
    "n_exclamations": "words that end in an exclamation mark",
}

SYMBOLS = "#*$%&|<>"

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "das den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "a con de del el en es la las los no para por que se un una y",
    "fr": "au dans de des du en est et la le les par pour que qui sur un une",
}

_PUNCTUATION = ".,;:?'\"()«»“”‘’¿¡„،؟।"
# \pM matches combining marks: Indic vowel signs and decomposed accents.
_PLAIN_WORD = r"^\pL[\pL\pM]*(['’-]\pL[\pL\pM]*)*$"
_NON_LATIN = r"^\P{Latin}+$"
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)
_SENTENCE_END = r"[.?!؟।]['\")»”“’]*$"
_REPEAT_WINDOW = 5


@arrow_udf(StructType([StructField(name, LongType()) for name in SIGNALS]))
def compute_text_signals(texts: pa.Array) -> pa.Array:
    """Return a struct of all `SIGNALS` for each text. All are 0 for a null or empty text."""
    batch_signals = [
        _compute_batch_signals(texts[batch_slice]) for batch_slice in text_slices(texts)
    ]
    columns = [
        np.concatenate([signals[name] for signals in batch_signals]) for name in SIGNALS
    ]
    return pa.StructArray.from_arrays(columns, list(SIGNALS))


def _compute_batch_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_word_keys = words.owners << 32 | words.ids
    word_signals = {
        name: value[words.ids]
        for name, value in _compute_word_signals(words.vocabulary).items()
    } | {
        "n_repeat_words": _in_repeated_window(words),
        "n_distinct_words": run_starts(np.sort(text_word_keys)),
        "n_stutters": ~run_starts(text_word_keys),
    }
    totals = {
        name: np.diff(lengths_to_offsets(value)[words.offsets])
        for name, value in word_signals.items()
    }
    return {"n_words": np.diff(words.offsets), **totals, **_line_counts(texts)}


def _compute_word_signals(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute each distinct word's per-occurrence contribution to the signals."""
    data, offsets = to_utf8_buffers(vocabulary)
    trimmed = pc.utf8_trim(vocabulary, _PUNCTUATION)
    stop_words = pa.array(" ".join(STOP_WORDS.values()).split(), vocabulary.type)
    is_plain = pc.utf8_is_alpha(trimmed)
    is_plain = pc.or_(
        is_plain, _match_candidates(trimmed, pc.invert(is_plain), _PLAIN_WORD)
    )
    is_non_ascii = pc.invert(pc.string_is_ascii(trimmed))
    last_bytes = data[offsets[1:] - 1]
    is_end_candidate = pa.array(
        (last_bytes > 0x7F) | np.isin(last_bytes, list(b"'\")"))
    )
    has_ascii_terminator = np.isin(last_bytes, list(b".?!"))
    matches_end_pattern = _match_candidates(vocabulary, is_end_candidate, _SENTENCE_END)
    signals = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": np.diff(
            lengths_to_offsets(np.isin(data, list(SYMBOLS.encode())))[offsets]
        ),
        "n_plain_words": is_plain,
        "n_non_latin_words": _match_candidates(
            trimmed, pc.and_(is_plain, is_non_ascii), _NON_LATIN
        ),
        "n_unspaced_words": _match_candidates(trimmed, is_non_ascii, _UNSPACED),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_stop_words": pc.is_in(pc.ascii_lower(trimmed), stop_words),
        "n_sentence_ends": pc.or_(has_ascii_terminator, matches_end_pattern),
        "n_exclamations": last_bytes == ord("!"),
    }
    return {name: np.asarray(values) for name, values in signals.items()}


def _match_candidates(
    words: pa.Array, is_candidate: pa.Array, pattern: str
) -> pa.Array:
    """Flag candidate words that match `pattern`. `is_candidate` is a cheap regex prefilter."""
    matches = pc.match_substring_regex(words.filter(is_candidate), pattern)
    return pc.replace_with_mask(is_candidate, is_candidate, matches)


def _in_repeated_window(words: Words) -> np.ndarray:
    text_indices = words.owners
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_indices[last_offset:] == text_indices[:-last_offset])
    word_hashes = mix_hash(words.ids.astype(np.uint64) + ODD_MULTIPLIER)
    ngram_hashes = text_indices[:-last_offset].astype(np.uint64)
    for offset in range(_REPEAT_WINDOW):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    repeated_starts = starts[occurrences(ngram_hashes[starts])[0]]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    text_line_keys = np.sort(text_indices << 32 | line_ids)
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_indices[~run_starts(text_line_keys)], minlength=len(texts)
        ),
    }
