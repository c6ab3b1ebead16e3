"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    """key_a key_b document bucket id count first leader group score label kept
    component_id threshold perplexity n_words line_no shape a.b""".split()
)


def make_vocabulary(
    size: int = 3000, alphabet: str = "abcdefghijklmnopé", seed: int = 0
) -> list[str]:
    """Generate a list of distinct random words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(2 * size)
    )
    return list(dict.fromkeys(words))[:size]


def random_text(
    rng: random.Random, n_words: int, vocabulary: list[str] = make_vocabulary()
) -> str:
    """Generate text by sampling `n_words` words from the vocabulary."""
    return " ".join(rng.choices(vocabulary, k=n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> Rows:
    """Build rows covering null, empty, blank and very long texts, null IDs and duplicates."""
    rng = random.Random(99)
    texts = [
        None,
        "",
        " \t\n ",
        "one",
        "字 😀 \x00",
        random_text(rng, 40_000),
        "z" * 3000,
    ]
    duplicate = (first_id - 1, random_text(rng, 60))
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (None, random_text(rng, 50)),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (ID, text) rows with a null `lang` and name-collision test columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = [
        expr("string(NULL) AS lang"),
        *(lit("x").alias(name) for name in COLLIDING_COLUMN_NAMES),
    ]
    return spark.createDataFrame(table).repartition(partitions).select("*", *extra_cols)


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def find_connected_components(edges) -> dict[int, int]:
    """Map each node in `edges` to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
