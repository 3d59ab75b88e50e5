"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, records

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "result",
    "Fields",
    "group",
    "size",
    "count",
    "place",
    "draw",
    "id",
    "a.b",
]

# Null and duplicate IDs, null and blank texts, a duplicate row and unusual characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (None, "a text without an id"),
    (None, None),
    (-4, "one of two texts under one id"),
    (-4, "the other of the two"),
    (-5, "this row is there twice, with ünïcödé, 漢字, 🙂 and a \x00"),
    (-5, "this row is there twice, with ünïcödé, 漢字, 🙂 and a \x00"),
]


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoprstuäé"
) -> str:
    """Generate ``num_words`` random space-separated words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting passthrough columns."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def check_and_drop_passthrough(result_df: DataFrame) -> list[dict]:
    """Assert that the passthrough columns are unchanged and return the rows without them."""
    rows = records(result_df)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def connected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
