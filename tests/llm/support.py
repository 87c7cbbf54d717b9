"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import llm
from feedmill.frames import create_local_df

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """ids n_tokens spans kept merit score slot shard block size node digest salt key rest
    n_words held_out layout blocks vector floor start decoded n_masked""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words mixed with English stop words, ten words per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that it for was with".split())
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))

    lines = (
        " ".join(generate_word() for _ in range(min(10, n_words - n)))
        for n in range(0, n_words, 10)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "one"),
    (6, "two  WORDS"),
    (
        7,
        "no break   wide\x1fspace \x00 ÉCOLE école 日本語 🙂🙂 İß\r\nit's <|endoftext|>\n",
    ),
    (8, generate_text(8, 30_000)),
    (9, "x" * 20_000),
    (10, generate_text(10, 80)),
    (10, generate_text(10, 80)),
    (None, generate_text(11, 60)),
    (-12, "again " * 300),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "a.dotted name"]}
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or "",
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_reference_sql(data_dir: str, filename: str) -> pa.Table:
    """Run a packaged SQL file in DuckDB against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        return connection.sql(
            Path(llm.__file__).with_name(filename).read_text()
        ).to_arrow_table()
