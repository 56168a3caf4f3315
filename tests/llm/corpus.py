"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowprofile.runtime import create_local_df

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """anchor block bucket cell component_id doc key kept label language leader n n_words node row score
    shard size slot spans token_ids version window""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu vas el on dri pe"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace randomly chosen words with tokens unique to the seed and word position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_documents() -> list[Doc]:
    """Return documents with nulls, blanks, unusual characters, very long texts, a duplicate row and boundary IDs."""
    duplicate_row = (9008, generate_text(9008, 80))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "  Zwei Wörter \x00 nul \U0001f600 İstanbul 漢字かな\x85 ▁ \n\n"),
        (9005, generate_text(9005, 120_000)),
        (9006, "x" * 70_000),
        (9007, "again " * 300),
        duplicate_row,
        duplicate_row,
        (None, generate_text(9009, 60)),
        (None, None),
        (-(2**63), "12345 67890 !!! ???"),
        (2**63 - 1, generate_text(9010, 70).replace(" ", " \r\n\t")),
    ]


def load_documents(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def create_documents_df(
    spark: SparkSession, rows: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
