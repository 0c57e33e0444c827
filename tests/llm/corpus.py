"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwarden.model import Table
from tests.support import create_df

DOCUMENTS = Table("documents", "doc_id bigint, text string, lang string, source string")
LABELS = Table("labels", "doc_id bigint, toxic bigint")
PAGES = Table("pages", "page_id bigint, url string, html string")

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "doc key KEY_ copy salt score runs runs_key spans start end ids pool group a.b".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri sö tu".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def paragraphs(*seeds: int) -> str:
    return "\n".join(generate_text(seed, 30) for seed in seeds)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c \n\n"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, paragraphs(1, 2, 3, 4)),
    (6, paragraphs(1, 2, 3, 4)),
    (6, paragraphs(5, 6)),
    (None, paragraphs(1, 2, 3, 7)),
    (None, None),
    (-7, "ÉCOLE İstanbul ΟΔΟΣ é   \x85\x1c\x00 漢字🙂\r\n" * 40),
    (2**62, "a" * 40_000),
    (9, "echo " * 3_000),
    (10, "\n".join(generate_text(seed, 12) for seed in range(100, 3_100))),
    (11, "it's <|endoftext|>I'LL  go\n\n 12,5!?  \x1d <|startoftext|> "),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text, and optional language and source."""
    return create_df(spark, DOCUMENTS, [(*row, None, None)[:4] for row in rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def preserves_other_columns(input_df: DataFrame, output_df: DataFrame) -> bool:
    values = {
        tuple(row[name] for name in CONFLICTING_COLUMN_NAMES)
        for row in output_df.collect()
    }
    return (
        values == {tuple(CONFLICTING_COLUMN_NAMES)}
        and output_df.dtypes == input_df.dtypes
    )
