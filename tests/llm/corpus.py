"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import re
from collections.abc import Iterable, Mapping, Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ÉCOLE école École　漢字 😀 é",
    "nul\0inside \x1c\x85 controls",
    "x" * 5000,
    "Same Line\r\nSame Line\n\n\nsame line",
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "rows",
        "key",
        "size",
        "draw",
        "copy",
        "copies",
        "target",
        "weight",
        "digest",
        "document",
        "node",
    ),
    *(
        "score",
        "n_tokens",
        "total",
        "shard",
        "slot",
        "cell",
        "unit",
        "_lane",
        "_slice",
        "dotted.name",
    ),
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate synthetic words with a Zipf-like distribution: a few are frequent and most are rare."""
    syllables = ["ta", "ri", "mo", "ne", "lu", "ka", "si", "do", "ve", "pa"]
    ranks = (int(10 ** rng.uniform(0, 4)) for _ in range(num_words))
    return ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def find_connected_components(
    neighbors: Mapping[int, set[int]],
) -> dict[int, tuple[int, int]]:
    """Map each node to its component ID (the lowest reachable node ID) and its degree."""
    component_ids = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in neighbors}
