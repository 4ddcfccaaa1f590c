"""Small synthetic test corpora, generated from nonsense syllables."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "su", "ti", "vo", "zü", "語", "Be"]
# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row doc_key text_key node root bucket address payload words kinds slot copy number id vector "
    "first stratum good grade quality others kept toxic n_words n_removed start length odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def rank(doc_id: int | None) -> int:
    """Return a sort key that orders document IDs ascending, nulls last."""
    return 2**63 if doc_id is None else doc_id


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> list[Document]:
    """Build a corpus with duplicates, shared passages and the edge cases operators must handle."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts += [
        f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 30 - n)}"
        for n in range(0, 30, 3)
    ]
    texts += [
        texts[3],
        texts[3],
        apply_random_edits(rng, passage, 1),
        passage.upper(),
        f"{passage} " * 3,
    ]
    texts += [None, "", " \t\r\n\x0b\x0c", "one", "a b c \x00 \x1c\x85 😀", "x" * 3000]
    texts += [
        "x" * 2000,
        "la " * 400,
        passage.replace(" ", "\n \t"),
        long_text,
        long_text[9000:],
    ]
    ids = rng.sample(range(-20, 500), len(texts))
    rows = list(zip(ids, texts))
    rows += [
        rows[5],
        rows[5],
        rows[42],
        (ids[6], generate_text(rng, 40) + " " + passage),
    ]
    rows += [
        (None, texts[7]),
        (None, generate_text(rng, 70)),
        (None, None),
        (2**62, passage),
    ]
    rng.shuffle(rows)
    return rows


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))
