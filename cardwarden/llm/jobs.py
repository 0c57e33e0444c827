"""Corpus processing jobs over a directory of ``documents``, ``labels`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    split,
)

from cardwarden.llm import (
    bpe,
    line_dedup,
    packing,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from cardwarden.llm.columns import text_bytes, text_or_empty
from cardwarden.llm.passage_dedup import with_repeats_and_passages
from cardwarden.llm.quality import evaluate_quality
from cardwarden.llm.site_templates import extract_main_text
from cardwarden.llm.spans import total_span_length, union_spans
from cardwarden.llm.syncmers import trace_passages
from cardwarden.llm.vocabulary import get_tokenizer_path
from cardwarden.llm.word_tokens import word_token_ids
from cardwarden.session import create_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), pairs AS (
    SELECT doc_id, number, lead(number) OVER w AS last_number, [line, lead(line) OVER w] AS run
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW w AS (PARTITION BY doc_id ORDER BY number)
), long_lines AS (
    SELECT doc_id, number, number AS last_number, [line] AS run
    FROM lines
    WHERE len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) > 50
), later AS (
    SELECT * FROM (SELECT * FROM pairs UNION ALL SELECT * FROM long_lines)
    WHERE last_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number, true AS gone
    FROM later
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
       count(*) AS n_lines, count(gone) AS n_removed_lines
FROM lines LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return the token count and digests of both results."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", bpe.round_trip(col("text"), tokenizer_path).alias("trip"))
        .select("doc_id", "trip.*")
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            expr(
                "sha2(array_join(cast(ids as array<string>), ','), 256) as ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages as WARC files to ``folder`` (temporary by default) and read the records back."""
    folder = folder or create_work_folder(spark, "warc")
    files = warc.write_archives(
        warc.chunk_pages(read_table(spark, data_dir, "pages")), folder
    )
    return warc.list_records(warc.read_archives(files, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and score every document."""
    score = toxicity.toxicity(col("text"), train_toxicity_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def build_packing_manifest(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack documents, and return each piece's position, token ids and their CRC."""
    token_ids = word_token_ids(
        col("text"), get_tokenizer_path(WORD_TOKENIZER, tokenizers)
    )
    return packing.list_pieces(
        packing.pack_documents(docs, token_ids, END_OF_DOCUMENT)
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step_id", "rank", "ids"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents and return the packing manifest without token ids."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizers
    ).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality thresholds for its language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.withColumn("failed_rules", array_join("failed_rules", ","))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and count the removed lines."""
    return line_dedup.with_repeated_runs(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        line_dedup.remove_line_ranges(text_or_empty(), col("runs")).alias("text"),
        size(split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
        total_span_length(col("runs")).alias("n_removed_lines"),
    )


def borrowed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages first seen in an earlier document, with their positions in both documents."""
    return trace_passages(read_table(spark, data_dir, "documents"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all long repeated substrings and return the remaining text with removal statistics.

    ``n_removed``, ``n_spans`` and ``kept_sha256`` only reflect repeats of at least 400 bytes.
    ``text`` also excludes passages of over 50 words shared with another document, and the leftover
    bytes of any partially removed character. ``n_passage_bytes`` is the total size of those
    passages, whether or not they overlap a repeat.
    """
    repeats = col("spans.repeats")
    passages = col("spans.passages")
    remaining_bytes = substring_dedup.remove_spans(text_bytes(), repeats)
    all_spans = union_spans(repeats, passages)
    deduped_bytes = substring_dedup.remove_spans(
        text_bytes(), all_spans, whole_characters=True
    )
    return with_repeats_and_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        total_span_length(repeats).alias("n_removed"),
        size(repeats).cast("long").alias("n_spans"),
        sha2(remaining_bytes, 256).alias("kept_sha256"),
        deduped_bytes.cast("string").alias("text"),
        total_span_length(passages).alias("n_passage_bytes"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
