"""Helpers for tokenizer files in the JSON format of the ``tokenizers`` library."""

import gc
import os
from collections.abc import Callable
from itertools import count
from pathlib import Path
from string import ascii_letters
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Letters in ASCII and U+00C0 to U+00FF, which split and case-fold the same in all Unicode versions.
PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(path: str, factory: Callable[[str], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` on a tokenizer's JSON once per Python worker.

    The file is broadcast; its size does not depend on the data. A worker retains a broadcast while
    its tasks use it, so later tasks reuse the same instance and its caches.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"json": Path(path).read_text("utf-8")}
    )

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            # Free any earlier job's encoder, which forms a reference cycle with its caches.
            gc.collect()
            cache["built"] = factory(cache["json"])
        return cache["built"]

    return get_or_create


def _build_byte_alphabet() -> str:
    """Build the byte-to-character mapping of a byte-level vocabulary.

    Visible Latin-1 characters map to themselves. Other bytes map to code points starting at 256.
    """
    extra_code_points = count(256)
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(extra_code_points))
        for byte in range(256)
    )


BYTE_ALPHABET = _build_byte_alphabet()


def to_byte_alphabet(text: str) -> str:
    """Convert text to its representation in a byte-level vocabulary."""
    return text.encode().decode("latin-1").translate(BYTE_ALPHABET)
