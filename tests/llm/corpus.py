"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und von den zu das mit".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  two  spaces,\ttab\r\nline\n\nline\nline\n \n ",
    "no break em line\x85next\x1cfile   　 x  y   z",
    "ÉCOLE Straße İstanbul ΣΟΦΟΣ 東京 😀😀 é ﻿mark \U0010ffff",
    "nul\x00byte and \x7f",
    "it's we'll they'VE 'tis <|endoftext|> a<|endoftext|>b  <|endoftext|>\n<s> </s> <unk> <0x41>",
    "### $$$ a|b <c> 100% & *",
    "a b c d e a b c d e f",
    "x" * 5000,
    " " * 70 + "indented" + " " * 33,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate text that mixes random pseudo-words with common words of ``lang``."""
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti ou st".split()
    words = [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing dict keys and omitted trailing tuple fields become null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_corpus(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all four tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
