"""Size-checked broadcast joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    isnull,
    least,
    lit,
)

from newsloom.session import materialize

#: Session config keys and their defaults.
BROADCAST_BYTES = ("spark.newsloom.broadcastBytes", 64 * 1024 * 1024)
HOT_KEY_ROWS = ("spark.newsloom.hotKeyRows", 20_000)

# A key outside the 10,000 most frequent accounts for under 0.01% of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000

_SIZE_BYTES_SQL = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


def get_int_setting(rows: DataFrame, name_and_default: tuple[str, int]) -> int:
    """Read an integer config value from the Spark session of ``rows``."""
    name, default = name_and_default
    return int(rows.sparkSession.conf.get(name, str(default)))


def measure_size_bytes(rows: DataFrame) -> int:
    """Scan ``rows`` and return their uncompressed size in bytes, serialised as JSON."""
    return rows.selectExpr(_SIZE_BYTES_SQL).collect()[0][0]


def is_broadcastable(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether their size is within the broadcast threshold."""
    return measure_size_bytes(rows) <= get_int_setting(rows, BROADCAST_BYTES)


def find_hot_keys(
    counts: DataFrame, keys: Sequence[str], count_sql: str = "count"
) -> DataFrame:
    """Return up to 10,000 hot keys and their salt counts, for use with ``salted_join``.

    ``counts`` has one row per key, and ``count_sql`` is the SQL expression for that key's row count.
    """
    num_salts = least(
        ceil(expr(count_sql) / get_int_setting(counts, HOT_KEY_ROWS)), lit(_MAX_SALTS)
    ).alias("_salts")
    return (
        counts.select(*keys, num_salts)
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    busiest: DataFrame,
    hint: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, salting hot keys. Supports inner, left, semi and anti joins.

    ``busiest`` is the output of ``find_hot_keys`` and may cover a subset of the join key columns. Rows with a hot
    key are salted by hashing the ``spread_by`` column, and their matches in ``table`` are replicated for every salt.
    All other keys join as usual. ``hint`` applies to ``table``.
    """
    hot_keys = broadcast(busiest)
    hot_key_columns = busiest.columns[:-1]
    # Null keys never match, so their rows can take any salt without replication.
    null_key_sql = " OR ".join(f"{key} IS NULL" for key in keys)
    row_salt = expr(
        f"pmod(xxhash64({spread_by}), if({null_key_sql}, {_MAX_SALTS}, coalesce(_salts, 1)))"
    )
    all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    salted = (
        rows.join(hot_keys, hot_key_columns, "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    replicated = (
        table.join(hot_keys, hot_key_columns, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(
        replicated.hint(hint) if hint else replicated, [*keys, "_salt"], how
    ).drop("_salt")


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Detect hot keys and join, using ``salted_join`` if there are any. Scans ``rows`` twice."""
    hot_keys_df = find_hot_keys(
        rows.groupBy(*keys).agg(count("*").alias("_rows")), keys, "_rows"
    )
    hot_keys = hot_keys_df.toArrow()
    if hot_keys.num_rows == 0:
        return rows.join(table, list(keys), how)
    return salted_join(
        rows,
        table,
        keys,
        how,
        spread_by,
        rows.sparkSession.createDataFrame(hot_keys, hot_keys_df.schema),
    )


class Lookup:
    """A lookup table with few rows per key, measured once and reused across joins with larger tables."""

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self.small = is_broadcastable(table)

    def attach(self, rows: DataFrame, how: str, spread_by: str) -> DataFrame:
        """Join the table to ``rows``, using a broadcast join if it is small enough and a skew join otherwise."""
        if self.small:
            return rows.join(broadcast(self.table), self.key, how)
        return skew_join(rows, self.table, [self.key], how, spread_by)

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Filter a large lookup to the keys in ``rows``. For a micro-batch, the result is usually broadcastable."""
        if self.small:
            return self
        distinct_keys = materialize(rows.select(self.key).distinct())
        return Lookup(
            materialize(filter_by_keys(self.table, distinct_keys, [self.key])), self.key
        )


def _semi_join_with_size_check(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> tuple[DataFrame, bool]:
    batch_keys = batch.select(*keys).distinct()
    size_bytes, min_key, max_key = batch_keys.selectExpr(
        _SIZE_BYTES_SQL, f"min({keys[0]})", f"max({keys[0]})"
    ).collect()[0]
    can_broadcast = size_bytes <= get_int_setting(batch, BROADCAST_BYTES)
    # For keys that increase over time, such as ids, the range predicate lets the scan skip older files.
    in_range = table.filter(
        col(keys[0]).between(min_key, max_key) | isnull(keys[0]) & lit(match_nulls)
    )
    batch_keys = batch_keys.toDF(*(f"_wanted_{key}" for key in keys))
    condition = expr(
        " AND ".join(
            f"{key} {'<=>' if match_nulls else '='} _wanted_{key}" for key in keys
        )
    )
    return (
        in_range.join(
            broadcast(batch_keys) if can_broadcast else batch_keys,
            condition,
            "left_semi",
        ),
        can_broadcast,
    )


def filter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Semi-join a large table to the keys in ``batch``. For a small batch, the table is not shuffled."""
    return _semi_join_with_size_check(table, batch, keys, match_nulls)[0]


def unseen(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``. Scans ``batch`` three times.

    A plain anti join would shuffle the whole history for every batch. Filtering the history to the batch's keys
    first leaves no more rows than the batch has.
    """
    existing_keys, can_broadcast = _semi_join_with_size_check(
        history.select(*keys), batch, keys
    )
    return batch.join(
        broadcast(existing_keys.distinct()) if can_broadcast else existing_keys,
        list(keys),
        "left_anti",
    )
