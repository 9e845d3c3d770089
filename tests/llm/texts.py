"""Helpers for building test documents. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """score size count row digest node root draw label rung kept fingerprint piece_ids lossless class_id
    stratum weight cutoff col _salt episode turns perspective""".split()


def make_prose(seed: int, n_words: int = 80) -> str:
    """Generate random words, about 10% of which end with a period."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pa re si to vu ga de fi ho ju".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` random words in `text` with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  Words\n",
    "no break spaces\x1c ÑANDÚ 😀😀 \x00 ▁mark <s> <|im_end|> 漢字 é İß",
    "a a a a a a\nb # c\n\n \nb # c\nb # c \n \n<$>",
    "x" * 3000,
    make_prose(1, 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case texts, nulls in every column, exact duplicates and duplicate ids with different texts."""
    rows = [(i, text, "en", f"s{i % 2}") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, make_prose(20), "en", "s0")] * 3 + [
        (20, make_prose(21), None, None),
        (None, make_prose(22), "es", None),
    ]
    return rows + [
        (None, make_prose(23), None, "s1"),
        (None, None, None, None),
        (-(2**63), make_prose(24), "en", ""),
    ]


def table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with `CONFLICTING_COLUMNS` added. Rows may omit trailing columns."""
    df = spark.createDataFrame(table(rows)).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def labels(spark: SparkSession, labels_by_id: dict[int, int]) -> DataFrame:
    columns = {
        "doc_id": pa.array(labels_by_id, pa.int64()),
        "label": pa.array(labels_by_id.values(), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def has_native_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|InArrow|NestedLoop|Cartesian", plan)
