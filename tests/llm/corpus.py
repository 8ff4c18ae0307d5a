"""Small synthetic test corpora and brute-force reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two\x0bWORDS",
    "\x00 \x00\x00",
    "ÉCOLE école 😀 x",
    "12 34 ?!",
]


def generate_words(seed: object, length: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words: list[str], num_edits: int, seed: object) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    rng, words = random.Random(str(seed)), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | list[str] | None]]
) -> DataFrame:
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return spark.createDataFrame(text_rows, "doc_id long, text string")


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns or need quoting. Each holds its own name."""
    return rows.select(
        "*", *(lit(name).alias(name) for name in (*names, "_aside_0", "a.b"))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Compare all pairs and return each row's connected component ID (the minimum member ID) and degree."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if is_linked(a, b):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for row in components[b]:
                    components[row] = components[a]
    component_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return list(zip(component_ids, degrees, strict=True))
