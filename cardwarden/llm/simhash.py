"""Near-duplicate document detection using SimHash, with pigeonring candidate filtering.

Two fingerprints match if their Hamming distance is at most ``d``. The bits are split into a ring of
``d + 1`` segments. By the pigeonring principle (Qin and Xiao, 2018), a matching pair has a starting
segment from which every chain of ``n`` consecutive segments has at most ``n * d / (d + 1)``
differing bits: none in the first, one in the first two, and so on.

An equi-join covers the first two segments of the chain. The join key is the first segment plus all
but one part of the second, since the one differing bit falls in a single part. Candidates are then
filtered by each chain's threshold before the full Hamming distance check.

Fingerprints are deduplicated before the search. Oversized buckets are never self-joined: they are
split with a new ring over the bits in which their members may differ, until all buckets are small.
"""

from functools import partial, reduce
from itertools import accumulate, count, repeat, starmap

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    row_number,
    sort_array,
    struct,
)

from cardwarden.llm.columns import (
    apply_row_udf,
    document_key,
    text_bytes,
    unique_column_name,
)
from cardwarden.llm.tables import salted_join, materialize, with_group_totals
from cardwarden.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 64

_SEED = 42
_BITS = 64
_PARTS_PER_SPLIT = 3
_SHINGLES_PER_BLOCK = 2**15


def _simhash(size: int, data: bytes) -> int:
    words = data.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    num_shingles = len(words) - size + 1
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BLOCK):
        block = words[start : start + _SHINGLES_PER_BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(block[offset:] for offset in range(size))))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def simhash(data: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes: the bitwise majority of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle, and
    text with no words hashes to zero. Tied bits are set to 0.
    """
    return apply_row_udf(lambda: partial(_simhash, shingle_words), "long", data)


def _split_mask(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into consecutive masks of nearly equal size."""
    bits = [
        bit
        for bit in (*(1 << n for n in range(_BITS - 1)), -1 << _BITS - 1)
        if mask & bit
    ]
    return [
        sum(bits[len(bits) * n // num_parts : len(bits) * (n + 1) // num_parts])
        for n in range(num_parts)
    ]


def ring_probes(free_mask: int, max_distance: int) -> list[tuple[int, list[int]]]:
    """Return probes covering every way two matching fingerprints can differ within ``free_mask``.

    Each probe holds the mask of bits that may still differ and the masks of the chains of 1, 2, ...
    segments.
    """
    segments = _split_mask(free_mask, max_distance + 1)
    probes = []
    for start in range(len(segments)):
        ring = segments[start:] + segments[:start]
        chain_masks = list(accumulate(ring[:-1]))
        parts = set(_split_mask(sum(ring[1:2]), _PARTS_PER_SPLIT))
        probes += [(part + sum(ring[2:]), chain_masks) for part in sorted(parts)]
    return probes


def _assign_buckets(
    fingerprints: DataFrame, free_masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per probe, and drop singleton buckets.

    ``chains[n]`` is the mask of the probe's first ``n`` segments.
    """
    probe_ids = count()

    def format_probe(free_mask: int, chain_masks: list[int]) -> str:
        chains_sql = ", ".join(f"{mask}L" for mask in [0, *chain_masks])
        return f"struct({next(probe_ids)} as probe, {free_mask}L as free, array({chains_sql}) as chains)"

    probes_sql = ", ".join(
        f"{mask}L, array({', '.join(starmap(format_probe, ring_probes(mask, max_distance)))})"
        for mask in free_masks
    )
    probes = fingerprints.selectExpr("fingerprint", f"inline(map({probes_sql})[free])")
    keyed_probes = probes.selectExpr("*", "fingerprint & ~free as key")
    size = F.count("*")
    return with_group_totals(
        keyed_probes, ["probe", "key"], ["fingerprint"], size > 1, size=size
    )


def _find_pairs_in_buckets(buckets: DataFrame, max_distance: int) -> DataFrame:
    left = buckets.selectExpr("probe", "key", "chains", "fingerprint as a")
    right = buckets.selectExpr("probe", "key", "fingerprint as b")
    diff_bits = col("a").bitwiseXOR(col("b"))
    candidates = left.join(right, ["probe", "key"]).filter("a < b")
    for chain_length in range(2, max_distance + 1):
        chain_distance = bit_count(diff_bits.bitwiseAND(col("chains")[chain_length]))
        candidates = candidates.filter(
            chain_distance <= chain_length * max_distance // (max_distance + 1)
        )
    return candidates.filter(bit_count(diff_bits) <= max_distance).select("a", "b")


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a < b`` within a Hamming distance of ``max_distance``.

    ``bucket_limit`` bounds the number of candidates per fingerprint and does not affect the result.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError("the distance must lie between 0 and 63")
    is_oversized = (col("size") > bucket_limit) & (bit_count("free") > max_distance)
    pending = fingerprints.selectExpr("fingerprint", "-1L as free").distinct()
    pair_dfs, free_masks = [], [-1]
    while free_masks:
        buckets = materialize(
            _assign_buckets(pending, free_masks, max_distance), "simhash-buckets"
        )
        pair_dfs.append(
            _find_pairs_in_buckets(buckets.filter(~is_oversized), max_distance)
        )
        pending = buckets.filter(is_oversized).select("fingerprint", "free").distinct()
        # The number of masks collected depends only on the distance, not on the data size.
        free_masks = (
            buckets.filter(is_oversized).agg(sort_array(collect_set("free"))).first()[0]
        )
    return reduce(DataFrame.union, pair_dfs).distinct()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the document key, fingerprint and connected component of each row."""
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("doc"), fingerprint), "simhashes"
    )
    edges = materialize(find_similar_pairs(fingerprints, max_distance), "simhash-links")
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled = salted_join(fingerprints, components, ["fingerprint"], ["doc"], "left")
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and blank texts have a fingerprint of zero and are matched like any other. Duplicate rows
    belong to the same group. ``component_id`` is null only if no document in the group has an id.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    labelled = with_group_totals(
        clustered, ["component"], ["doc"], component_id=F.min("doc.doc_id")
    )
    return labelled.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, chosen by smallest document key, with all its columns."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    canonical_keys = (
        clustered.groupBy("component").agg(F.min("doc").alias(key_col)).select(key_col)
    )
    tiebreak_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(canonical_keys, key_col)
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .drop(key_col, row_num_col)
    )
