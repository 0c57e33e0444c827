"""Byte-level BPE encoding, using dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's concatenated text encodes to those same two tokens. Each prefix of a word
therefore has exactly one possible last token: of the tokens ending there, the one compatible with
the last token of the preceding prefix. An Aho-Corasick automaton enumerates the candidates through
its suffix links, and backtracking through the stored tokens yields the encoding. Merges are never
replayed, so the running time is linear in word length, even for very long words.

Encoding and decoding are both column functions and require no shuffle.
"""

import json
import re
import sys
from array import array
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from cardwarden.llm.columns import apply_row_udf, apply_arrow_udf
from cardwarden.llm.memo import BoundedCache
from cardwarden.llm.vocabulary import (
    BYTE_ALPHABET,
    PLAIN_LETTERS,
    cache_per_worker,
    to_byte_alphabet,
)

_NUM_BYTE_TOKENS = 256
_PLAIN_WORD = re.compile(f"([{PLAIN_LETTERS}]+)([.,:;!?]*)")

# Safe split point: the byte-level pre-tokenizer never joins text across such a space.
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class MergeTable:
    """Tokens reachable through BPE merges, ranked with byte tokens first, then in merge order."""

    def __init__(self, merges: list):
        self.texts = list(BYTE_ALPHABET)
        self._parts: list[tuple[int, int] | None] = [None] * _NUM_BYTE_TOKENS
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {text: rank for rank, text in enumerate(self.texts)}
        unresolved_merges = []
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks:
                unresolved_merges.append((left, right))
            elif self.compatible(*(pair := (ranks[left], ranks[right]))):
                self._merged[pair] = ranks[left + right] = len(self.texts)
                self.texts.append(left + right)
                self._parts.append(pair)
        if any(left in ranks and right in ranks for left, right in unresolved_merges):
            raise ValueError(
                "a merge is listed before the merge that makes one of its parts"
            )

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary of two tokens before both are complete.

        Merges along the boundary are undone in reverse order. Each pair exposed at the boundary
        must rank after the merge just undone; on equal rank, the leftmost merge applies first.
        """
        rank_limit = sys.maxsize
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class Encoder:
    def __init__(self, config: dict):
        table = MergeTable(config["model"]["merges"])
        self._ids = [config["model"]["vocab"][text] for text in table.texts]
        self._lengths = [len(text) for text in table.texts]
        self._automaton = ahocorasick.Automaton()
        for token, text in enumerate(table.texts):
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._compatible = BoundedCache(
            lambda pair: table.compatible(*divmod(pair, 2**32)), 300_000
        )
        self._after_space = BoundedCache(self._encode_after_space)
        self._punctuation = BoundedCache(self._encode_chunk, 1_000)

    def _encode_word(self, word: str) -> list[int]:
        lengths = self._lengths
        compatible = self._compatible
        last_tokens, prefix_len = [], 0
        for end, token in self._automaton.iter(word):
            if end == prefix_len:
                prev_end = end - lengths[token]
                if prev_end < 0 or compatible[last_tokens[prev_end] << 32 | token]:
                    last_tokens.append(token)
                    prefix_len += 1
        ids = []
        while prefix_len:
            token = last_tokens[prefix_len - 1]
            ids.append(self._ids[token])
            prefix_len -= lengths[token]
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("i")
        for word, _ in self._split(chunk):
            ids.fromlist(self._encode_word(word))
        return ids.tobytes()

    def _encode_after_space(self, chunk: str) -> bytes:
        """Encode a chunk with a leading space.

        Plain words skip pre-tokenization and are cached separately from trailing punctuation.
        """
        word_match = _PLAIN_WORD.fullmatch(chunk)
        if not word_match:
            return self._encode_chunk(" " + chunk)
        if word_match[2]:
            return self._after_space[word_match[1]] + self._punctuation[word_match[2]]
        return array("i", self._encode_word(to_byte_alphabet(" " + chunk))).tobytes()

    def __call__(self, text: str | None) -> np.ndarray:
        encoded = []
        for position, part in enumerate(self._around_added.split(text or "")):
            if position % 2:
                encoded.append(array("i", [self._added[part]]))
            else:
                first, *rest = _SPACE_BEFORE_WORD.split(part)
                encoded.append(self._encode_chunk(first))
                encoded.extend(map(self._after_space.__getitem__, rest))
        return np.frombuffer(b"".join(encoded), np.int32)


class Decoder:
    def __init__(self, config: dict):
        char_to_byte = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for text, token_id in config["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, text))
        self._unknown = max(id_to_bytes) + 1
        self._spelling = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self._unknown + 1)]
        )

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        token_bytes = self._spelling.take(np.minimum(ids, self._unknown))
        offsets = np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0))]
        texts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")
        return [data.decode(errors="replace") for data in texts.to_pylist()]


class RoundTripCodec:
    def __init__(self, config: dict):
        self._encode = Encoder(config)
        self._decode = Decoder(config)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        ids = pa.array(list(map(self._encode, texts.to_pylist())), pa.list_(pa.int32()))
        decoded = pa.array(self._decode(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


def _make_codec_loader(
    codec_cls: Callable[[dict], Callable], tokenizer_path: str
) -> Callable[[], Callable]:
    _check_supported(json.loads(Path(tokenizer_path).read_text("utf-8")))
    return cache_per_worker(
        tokenizer_path, lambda config_json: codec_cls(json.loads(config_json))
    )


def encode(text: Column, tokenizer_path: str) -> Column:
    """Encode text to token IDs, matching the ``tokenizers`` library without special tokens.

    Null or empty text yields an empty array. An added token in the text is encoded as its own ID.
    """
    return apply_row_udf(
        _make_codec_loader(Encoder, tokenizer_path), "array<int>", text
    )


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Decode token IDs to text, including special tokens.

    Null and unknown IDs are skipped, a null array yields an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return apply_arrow_udf(
        _make_codec_loader(Decoder, tokenizer_path), "string", ids.cast("array<int>")
    )


def round_trip(text: Column, tokenizer_path: str) -> Column:
    """Return a struct of a text's token ``ids`` and the text ``decoded`` from them.

    Equivalent to ``encode`` followed by ``decode``, with one Python worker per task instead of two.
    """
    return_type = "struct<ids array<int>, decoded string>"
    return apply_arrow_udf(
        _make_codec_loader(RoundTripCodec, tokenizer_path), return_type, text
    )
