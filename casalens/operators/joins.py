"""Many-to-one joins that avoid sending all rows of a skewed key to a single task."""

import math
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.sources import files

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 50_000
MAX_SKEWED_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to a materialized `lookup` table that has one row per key.

    Broadcasts the table if its measured size is at most `BROADCAST_BYTES`, and otherwise falls back to `salted_join`.
    """
    if _fits_broadcast(lookup):
        return null_safe_join(facts, F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, spread_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join `facts` to a `lookup` table with one row per key, salting only the keys detected as skewed.

    A key gets about one salt per `ROWS_PER_SALT` fact rows, and its lookup row is replicated for each salt.
    Fact rows are assigned a salt by hashing `spread_by`, which should vary among the rows of a key.
    """
    n_salts_expr = _salts_per_key(facts, keys)
    salted = facts.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {n_salts_expr})) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts_expr} - 1)) AS _salt"
    )
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _salts_per_key(facts: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression for each key's salt count, a power of two.

    At most `MAX_SKEWED_KEYS` keys are salted. Any key beyond that limit has under 1 / `MAX_SKEWED_KEYS` of the rows.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    counts = (
        facts.selectExpr(f"{hash_expr} AS hashed")
        .groupBy("hashed")
        .count()
        .filter(f"count > {ROWS_PER_SALT}")
    )
    hashes_by_n_salts = defaultdict(list)
    for key_hash, count in (
        counts.orderBy(F.desc("count")).limit(MAX_SKEWED_KEYS).collect()
    ):
        hashes_by_n_salts[2 ** math.ceil(math.log2(count / ROWS_PER_SALT))].append(
            f"{key_hash}L"
        )
    branches = [
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_n_salts.items()
    ]
    return f"CASE {' '.join(branches)} ELSE 1 END" if branches else "1"


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast.

    File sizes rule out large tables without a scan. The rest are scanned, because compression can hide their true size.
    """
    directories = {unquote(path).rpartition("/")[0] for path in df.inputFiles()}
    if (
        sum(files.megabytes(df.sparkSession, directory) for directory in directories)
        * 1e6
        > BROADCAST_BYTES
    ):
        return False
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= BROADCAST_BYTES
    )
