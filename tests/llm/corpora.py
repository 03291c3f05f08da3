"""Synthetic text data and shared helpers for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "ÉCOLE école \x00 \xa0 日本語 🙂",
    "y" * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row node key size score group rank tie start tokens copies target leaks count".split()


def generate_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word insertions, deletions or substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[pos : pos + num_deleted] = [f"e{rng.randrange(30)}"] * num_inserted
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with internal names."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def connected_components(
    ids: list[int | None], is_linked
) -> tuple[list[int], list[int | None]]:
    """Compute each row's degree and the minimum id in its component by brute force."""
    nodes = range(len(ids))
    neighbours = [[b for b in nodes if b != a and is_linked(a, b)] for a in nodes]
    component_ids = {}
    for start in nodes:
        if start not in component_ids:
            visited = [start]
            for node in visited:
                visited += set(neighbours[node]).difference(visited)
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return list(map(len, neighbours)), [component_ids[node] for node in nodes]
