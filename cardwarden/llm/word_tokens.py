"""Token ids from a BPE tokenizer that lowercases, drops whitespace and adds end-of-word markers.

Such a tokenizer encodes each word independently. The words in a batch are therefore deduplicated
with Arrow, and the ``tokenizers`` library is called only for those missing from the worker's cache.
"""

import string
import struct

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from cardwarden.llm.columns import apply_arrow_udf
from cardwarden.llm.memo import BoundedCache
from cardwarden.llm.vocabulary import PLAIN_LETTERS, cache_per_worker, to_byte_alphabet

_PROBE_TEXT = "The ÉTÉ of 1999,\tit's  over!\nStraße. x"


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _lookup_token_ids(cache: BoundedCache, words: pa.Array) -> pa.Array:
    dict_array = words.dictionary_encode()
    ids = map(cache.__getitem__, dict_array.dictionary.to_numpy(zero_copy_only=False))
    return pa.array(list(ids), pa.binary()).take(dict_array.indices)


class WordEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self._plain, self._other = BoundedCache(self._encode_plain), BoundedCache(
            self._encode_fully, 100_000
        )
        if self(pa.array([_PROBE_TEXT]))[0].as_py() != self._encode_fully(_PROBE_TEXT):
            raise ValueError(
                "the tokenizer does not encode lower-cased words one by one"
            )

    def _encode_fully(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_plain(self, word: str) -> bytes:
        tokens = self._merge(word if word.isascii() else to_byte_alphabet(word))
        return _pack_ids([token.id for token in tokens])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing those made of ``PLAIN_LETTERS`` directly to the BPE model.

        Trailing punctuation and all other words go through the full tokenizer pipeline.
        """
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_plain = pc.match_substring_regex(stripped, f"^[{PLAIN_LETTERS}]+$")
        plain_words = pc.utf8_lower(pc.if_else(is_plain, stripped, ""))
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, PLAIN_LETTERS), words)
        parts = _lookup_token_ids(self._plain, plain_words), _lookup_token_ids(
            self._other, remainders
        )
        return pc.binary_join_element_wise(*parts, b"")

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        dict_array = words.values.dictionary_encode()
        ids = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def word_token_ids(text: Column, tokenizer_path: str) -> Column:
    """Return a text's token ids, without special tokens, packed as little-endian uint32 values."""
    return apply_arrow_udf(
        cache_per_worker(tokenizer_path, WordEncoder), "binary", text
    )
