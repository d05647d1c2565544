"""Small test corpora. All texts, labels and benchmark items are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadpanel.runtime import create_local_dataframe

BENCHMARK = [
    (2, "Which of these rivers is the longest one that flows into the northern sea?"),
    (10, "Name which of these rivers is the longest one that flows east."),
    (
        10,
        "An item that shares its id with another item of the benchmark, word for word.",
    ),
    (7, "Two, short WORDS!"),
    (7, "Two, short WORDS!"),
    (8, "short words"),
    (None, "an item without any id"),
    (5, None),
    (6, "?!"),
]

_SCHEMAS = {
    "documents": [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ],
    "labels": [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())],
    "benchmark": [("item_id", pa.int64()), ("text", pa.string())],
    "conversations": [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ],
}


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé ño ber il ön pa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators)).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and very long texts, and duplicate rows, ids and content."""
    shared_text = generate_text(1, 70)
    base_text = generate_text(2, 900)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "ONE  two",
        "one two three",
        "a\x00b \x1c \x85 \xa0 \u2028 İß 漢字 🙂🙂 e\u0301 'll 'S  \n\n  x ",
        "a" * 20_000,
        "ab " * 4_000,
        generate_text(3, 120_000),
        base_text,
        base_text,
        base_text.upper(),
        base_text + " kalo",
        f"{generate_text(4, 40)} {shared_text} {generate_text(5, 30)}",
        f"{shared_text}\n{generate_text(6, 50)}\n{shared_text}\n\n\n{shared_text}\r\n",
        f"{generate_text(7, 90)} WHICH of these rivers, is the longest one that flows into {generate_text(8, 9)}",
        "two short words",
        f"{BENCHMARK[2][1]} an item without any id {generate_text(9, 60)}",
        "Under the MIT license. cc by nc cc-by-NC; Apache License, Version 2.0 under the mit",
        "license",
    ]
    rows = list(enumerate(texts, 1))
    rows += [(50, generate_text(10, 80))] * 3 + [
        (51, generate_text(11, 80)),
        (51, generate_text(12, 80)),
    ]
    rows += [
        (None, generate_text(13, 80)),
        (None, generate_text(13, 80)),
        (None, base_text),
        (None, None),
    ]
    return rows + [
        (-(2**63), generate_text(14, 30)),
        (2**63 - 1, generate_text(14, 30)),
    ]


def write_corpus(output_dir: Path, empty: bool = False) -> str:
    """Write the edge-case tables as Parquet, or only their schemas if ``empty`` is set."""
    tables = {
        "documents": [
            (i, text, None, None, None) for i, text in make_edge_case_documents()
        ],
        "labels": [
            (1, 0, 1),
            (2, 0, 0),
            (9, 0, None),
            (11, 1, 0),
            (11, 1, 1),
            (None, 1, 1),
        ]
        + [(15, None, 1), (16, 1, 1), (50, 1, 0), (51, 1, 0), (999, 1, 0)],
        "benchmark": BENCHMARK,
        "conversations": [
            (1, 0, "user", "hello"),
            (1, 0, "user", "hello"),
            (1, None, None, None),
        ]
        + [(None, 1, "assistant", generate_text(15, 50_000)), (2, 0, "tool", "")],
    }
    for name, rows in tables.items():
        schema = pa.schema(_SCHEMAS[name])
        records = [] if empty else [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as tuples, without using Spark."""
    data = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in data.columns)))


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Read each document's id and text, replacing null text with an empty string."""
    return [
        (i, text or "")
        for i, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_from_rows(spark, list(enumerate(texts)))


def make_documents_from_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
