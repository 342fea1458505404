"""Small synthetic corpora and edge-case documents that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

from tests.helpers import frame

Doc = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ren", "sto", "é", "wu", "Tha", "ß", "nd", "or", "py")


def generate_words(
    seed: object, count: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    seed: object, count: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(generate_words(seed, count, syllables))


def make_edge_case_docs() -> list[Doc]:
    """Return documents with null, blank or very long text, unusual characters, and null, negative or duplicate IDs."""
    duplicate_text = generate_text("twice", 60)
    shared_text = generate_text("shared", 50)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, generate_text("one text of an id", 40) + "\n" + shared_text),
        (9005, shared_text + "\n" + generate_text("another text of the id", 45)),
        (None, generate_text("no id", 10) + "\n" + shared_text),
        (None, None),
        (-7, shared_text),
        (
            9006,
            "İSTANBUL ΣΟΦΟΣ\u00a0no\u2003break 𝔘𝔫𝔦 \x00\x00 \x1c\x85 e\u0301 #*$%&|<> "
            * 9,
        ),
        (9007, "a" * 5000),
        (9008, "a " * 3000),
        (9009, generate_text("very long", 120_000) + "\n" + shared_text),
    ]


def documents(docs: Sequence[Doc], num_partitions: int = 3) -> DataFrame:
    return frame("doc_id bigint, text string", *docs).repartition(num_partitions)


def rank(doc_id: int | None) -> float:
    """Return the sort key for document precedence: ascending ID, nulls last."""
    return float("inf") if doc_id is None else doc_id


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def find_true_ranges(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) range of each maximal run of true flags."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def load_corpus_into_duckdb(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection


def read_stored_docs(corpus_dir: str) -> list[Doc]:
    return (
        load_corpus_into_duckdb(corpus_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
