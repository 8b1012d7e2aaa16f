"""Byte-level BPE encoding and decoding. Encoding uses dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*, meaning
BPE would produce that pair from its own bytes (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). So among the tokens that are suffixes of a given prefix, exactly one is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton enumerates those
suffixes, the compatible one is stored, and the ids are recovered by backtracking. This runs in
linear time and needs no merge queue.
"""

import json
import math
import re
from functools import cache, lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from rosterlab.llm.arrays import binary_array, flatten_lists, to_utf8_buffers
from rosterlab.llm.runtime import distribute_file
from rosterlab.llm.tokenizing import WordwiseEncoder

_PAIR_CACHE_SIZE = 1 << 15


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize `text` into an `ids` column, matching the output of the `tokenizers` library.

    The tokenizer file must define a byte-level BPE without a normalizer. Special tokens in the text
    are recognized but never added. Null or empty text yields no ids, and nothing is truncated. Rows
    are encoded independently, so document ids, duplicates and table size do not affect the result.
    """
    tokenizer_file = distribute_file(docs.sparkSession, tokenizer_path)

    @arrow_udf("ARRAY<INT>")
    def encode(texts: pa.Array) -> pa.Array:
        return _load_column_encoder(tokenizer_file.local_path())(texts)

    return docs.withColumn("ids", encode("text"))


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids`, including special tokens, into a `decoded` text column.

    Null and unknown ids are skipped, null lists are treated as empty, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    tokenizer_file = distribute_file(df.sparkSession, tokenizer_path)

    @arrow_udf("STRING")
    def decode(id_lists: pa.Array) -> pa.Array:
        token_bytes = _load_token_bytes(tokenizer_file.local_path())
        ids, list_offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(token_bytes))
        data, byte_offsets = to_utf8_buffers(
            token_bytes.take(pa.array(ids, mask=is_unknown))
        )
        texts = binary_array(data, byte_offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return df.withColumn("decoded", decode("ids"))


class PrefixEncoder:
    """Encodes words using a `vocabulary` of token ids and a list of `merges` in priority order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        self._ranks: dict[tuple[int, int], int] = {}
        # Maps each token that BPE can produce to (merge rank, left token, right token).
        self._origins = {
            id_: (-1, id_, id_) for text, id_ in vocabulary.items() if len(text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if all(token in self._origins for token in pair) and self._compatible(
                *pair
            ):
                self._origins[vocabulary[left + right]] = (rank, *pair)
            self._ranks.setdefault(pair, rank)

        self._suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = {id_: len(text) for text, id_ in vocabulary.items()}
        for text, id_ in vocabulary.items():
            if id_ in self._origins:
                self._suffixes.add_word(text, id_)
        self._suffixes.make_automaton()
        # Compatibility is safe to cache once all merges are loaded. Long runs reuse a few pairs.
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def encode(self, word: str) -> list[int]:
        """Return the token ids for `word`, which must use the vocabulary's alphabet."""
        last_tokens: list[int] = []
        for end, token in self._suffixes.iter(word):
            if end == len(last_tokens):
                prev_end = end - self._lengths[token]
                if prev_end < 0 or self._fits(last_tokens[prev_end], token):
                    last_tokens.append(token)
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end -= self._lengths[ids[-1]]
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no earlier merge spans the boundary."""
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # When overlapping merges have equal rank, the leftmost takes precedence.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _read_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_byte_bpe = model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    if (
        not is_byte_bpe
        or config["normalizer"]
        or any(model.get(name) for name in unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return config


@cache
def _load_column_encoder(path: str) -> WordwiseEncoder:
    config = _read_tokenizer(path)
    model = config["model"]
    options = config["pre_tokenizer"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    encoder = PrefixEncoder(model["vocab"], merges)
    # Use the `tokenizers` word pattern, since Unicode classes differ between regex engines.
    pre_tokenizer = ByteLevel(
        options["add_prefix_space"], use_regex=options["use_regex"]
    )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    escaped_tokens = map(re.escape, sorted(special_tokens, key=len, reverse=True))
    special_token_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

    def encode(text: str) -> list[int]:
        ids = []
        for part in filter(None, special_token_pattern.split(text)):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenizer.pre_tokenize_str(part):
                    ids += encoder.encode(word)
        return ids

    return WordwiseEncoder(partial(map, encode))


@cache
def _load_token_bytes(path: str) -> pa.Array:
    """Return the bytes of every token, indexed by token id."""
    config = _read_tokenizer(path)
    # The byte-level alphabet maps printable bytes to themselves and the rest to U+0100 and up.
    alphabet = set(ByteLevel.alphabet())
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    vocabulary = config["model"]["vocab"]
    token_bytes = {
        id_: text.translate(byte_decoder).encode("latin-1")
        for text, id_ in vocabulary.items()
    }
    token_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        map(token_bytes.get, range(max(token_bytes) + 1)), pa.large_binary()
    )
