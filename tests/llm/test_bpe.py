import json
from hashlib import sha256
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardwarden.llm import bpe, jobs
from cardwarden.llm.vocabulary import BYTE_ALPHABET, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def config(path) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(config) -> bpe.Encoder:
    return bpe.Encoder(config)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("ab '\n\t\x1c\x85 ᠎s=-0é"))
def test_encoder_matches_reference_tokenizer(encoder, library, text):
    assert encoder(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_overlapping_and_unreachable_merges(config):
    merges = [
        ["b", "a"],
        ["a", "a"],
        ["a", "b"],
        ["ab", "a"],
        ["aa", "aa"],
        ["aa", "a"],
        ["b", "b"],
    ]
    tokens = [*BYTE_ALPHABET, *map("".join, merges)]
    model = config["model"] | {
        "merges": merges,
        "vocab": {t: n for n, t in enumerate(tokens)},
    }
    small_config = config | {"model": model, "added_tokens": []}
    bpe_encoder = bpe.Encoder(small_config)
    reference = Tokenizer.from_str(json.dumps(small_config))
    for word in map("".join, product("ab", repeat=9)):
        assert bpe_encoder(word).tolist() == reference.encode(word).ids


def test_encode_decode_round_trips_edge_case_documents(odd_docs, library, path):
    encoded_df = odd_docs.select("text", bpe.encode(col("text"), path).alias("ids"))
    rows = encoded_df.withColumn("decoded", bpe.decode(col("ids"), path)).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_round_trip_uses_single_python_eval_node(odd_docs, library, path):
    result_df = odd_docs.select("text", bpe.round_trip(col("text"), path).alias("trip"))
    result_df = result_df.select("text", "trip.*")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library, path):
    id_lists = [[158, 224], [50256, 64, 10**6], [255, 64, 172, 253]]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [None, -1, 64], None]], "i array<long>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [r[0] for r in df.select(bpe.decode(df.i, path)).collect()] == [
        *expected,
        "a",
        "",
    ]


def test_job_digests_match_reference_tokenizer(spark, sample_dir, sample_docs, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in sample_docs]
    assert to_multiset(jobs.bpe_round_trip(spark, sample_dir)) == to_multiset(expected)


def test_empty_input_returns_no_rows(no_docs, path):
    assert (
        no_docs.select(bpe.decode(bpe.encode(col("text"), path), path)).collect() == []
    )
    assert no_docs.select(bpe.round_trip(col("text"), path)).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(col("text"), get_tokenizer_path(jobs.WORD_TOKENIZER))
