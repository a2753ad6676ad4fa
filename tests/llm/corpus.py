"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeferry.sources.literals import create_local_dataframe

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ster",
    "un",
    "pra",
    "é",
    "vo",
    "zu",
    "ben",
    "dor",
    "ß",
    "ti",
    "ash",
    "qu",
    "ny",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "1234 5678 !!!",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字かな 🙂🙂 é J̌ no break line",
    "nul\x00byte and\x0bvertical\x1ctab",
    "It's <|endoftext|> isn't<|startoftext|>X <|ENDOFTEXT|> we'LL a.b,C...!'s",
)

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = tuple(
    "id node n word bucket row key pool slot path spans text_hash id_hash others ranks".split()
)


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, and duplicate, null and min/max IDs."""
    duplicate_row = (first_id + 50, generate_text(901, 40))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (first_id + 40, generate_text(900, 60_000)),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text(902, 40)),
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), generate_text(903, 30)),
        (2**63 - 1, generate_text(903, 30)),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame, adding each `CLASHING_NAMES` column with its own name as the value."""
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CLASHING_NAMES})
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns`, asserting that the `CLASHING_NAMES` columns are unchanged and no internal columns leaked."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    assert not [name for name in df.columns if name.startswith("_")]
    return [tuple(row[name] for name in columns) for row in rows]


def get_sample_dir(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_sample_rows(*columns: str, name: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_dir(name)}/documents.parquet",
        columns=list(columns or ("doc_id", "text")),
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def compute_component_ids(
    ids: list[int | None], adjacency: list[list[int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. `adjacency` holds row indices, not IDs."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = {
                    neighbor for row in frontier for neighbor in adjacency[row]
                } - component
            component_ids |= dict.fromkeys(
                component,
                min(
                    (ids[row] for row in component if ids[row] is not None),
                    default=None,
                ),
            )
    return [component_ids[row] for row in range(len(ids))]
