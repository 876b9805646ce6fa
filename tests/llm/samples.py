"""Small test corpora. All texts, including the deliberately corrupted ones, are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm.batches import Texts
from ordermill.llm.corpus import resolve_tokenizer_file
from tests.support import create_arrow_table, create_df

DOCS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "a a a a a a",
    "line\nline\n\n \nline\r\nline\n \n",
    "ÄÖ İı\u00a0ſ K 😀\x85end \x00\x1c #*$%&|<>",
    "<|endoftext|> it's 12\n\n  x",
    "漢字" * 200,
]


def prose(seed: object, words: int, letters: str = "aeinorstl") -> str:
    """Generate random sentences from a vocabulary determined only by ``letters``."""
    vocab_rng = Random(letters)
    text_rng = Random(str(seed))
    vocabulary = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(2, 9)))
        for _ in range(900)
    ]
    separators = text_rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=words)
    return "".join(
        text_rng.choice(vocabulary) + separator for separator in separators
    ).rstrip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy or pipe-delimited."""
    corrupt_word = (
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}$$$",
        lambda w: f"{w} |",
    )[seed % 3]
    return " ".join(map(corrupt_word, prose(seed, words).split()))


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case texts, a very long text, null and negative IDs, and duplicate IDs and rows."""
    duplicate_row = (50, prose("twice", 60))
    duplicate_id_rows = [
        duplicate_row,
        duplicate_row,
        (50, "another text"),
        (None, prose("anonymous", 60)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-7, prose("long", 30_000)),
        *duplicate_id_rows,
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns that collide with the operators' temporary columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "fields", "Key", "a.b")}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, rows)


def make_texts(values: list[str | None]) -> Texts:
    return Texts(pa.array(["skipped", *values], pa.string())[1:])


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write a corpus as Parquet. Omitted tables are empty, and document rows may omit ``lang``."""
    for name, schema in SCHEMAS.items():
        rows = [(*row, None)[: schema.count(",") + 1] for row in tables.get(name, [])]
        pq.write_table(create_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
