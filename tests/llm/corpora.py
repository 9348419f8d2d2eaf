"""Helpers for building small test corpora. All texts and edge cases are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.samples import create_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "a",
    "A  b",
    "  two  spaces  ",
    "line\n\n\n  indented\r\nend\n",
    "12345 67.8",
    "it's I'LL 'twas don’t",
    "no\u00a0 break\u0085 next\u2003 wide\u3000 \x1c \x1f x",
    "nul\0 in\0side \x7f",
    "Cafe\u0301 \u0301 İSTANBUL ΟΔΟΣ ẞ ﬁn Å",
    "日本語のテキスト、한국어 текст हिन्दी",
    "👩\u200d👩\u200d👧 🙂🙂 \U0010ffff",
    "<|endoftext|>",
    "a <|endoftext|> b<|startoftext|><|ENDOFTEXT|> </w> x</w>",
    "same text",
    "same text",
]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_paragraphs(text: str) -> set[str]:
    """Split a text at line breaks, and at the next sentence boundary whenever a paragraph exceeds 300 characters."""
    paragraphs = [[]]
    for character in text:
        if character not in "\r\n" and (character != " " or paragraphs[-1]):
            paragraphs[-1].append(character)
        if character in "\r\n" or character in ".!?。" and len(paragraphs[-1]) > 300:
            paragraphs.append([])
    return {"".join(characters).rstrip(" ") for characters in paragraphs if characters}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's working columns. Each holds its own name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def read_rows(folder: Path, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def write_corpus(folder: Path, **tables: list[tuple]) -> Path:
    """Write a corpus as Parquet. Omitted tables are written empty, and missing fields are null."""
    for table, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return folder


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    passage = generate_text(rng, 120)
    page = "é" * 500
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"é{passage}è",
        apply_random_edits(rng, passage, 1),
        generate_text(rng, 30_000),
        "ab" * 3_000,
    ]
    vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 0.0],
        [float("inf")],
        [0.0, 0.0],
        [-0.0001, 0.5],
        [3.0],
    ]
    vectors += [[rng.choice([-0.5, 0.25, 1.0]) for _ in range(3)] for _ in range(40)]
    payloads = [
        None,
        "",
        page,
        page,
        page,
        page[1:] + "e",
        page[1:] + "e",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        texts[-2],
    ]
    return {
        "documents": [
            (index - 3, text, rng.choice(["xx", "yy", None]))
            for index, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, None, rng.choice([0, 0, 1, None])) for doc_id in range(5, 40)
        ],
        "embeddings": [
            (50 * index - 200, vector) for index, vector in enumerate(vectors * 2)
        ],
        "pages": [
            (index - 2, rng.choice([None, "é b\r\nX: y"]), html)
            for index, html in enumerate(payloads)
        ],
    }
