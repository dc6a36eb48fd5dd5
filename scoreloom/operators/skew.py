"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import union_all

HOT_KEY_ROWS_SETTING = "spark.scoreloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

MAX_BROADCAST_BYTES_SETTING = "spark.scoreloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Expected sample rows for a key at the hot key threshold, and the minimum sample rows that trigger an exact count.
_SAMPLE_ROWS_PER_HOT_KEY = 200
_MIN_CANDIDATE_ROWS = 4

# Estimated key size per row. Used to skip sampling when the input is too small to contain a hot key.
_BYTES_PER_KEY = 24

_UNKNOWN_BYTES = 2**63 - 1

# A stream cannot be sampled in advance, so every key is salted across this many buckets.
_STREAM_PARTS = 16


@dataclass(frozen=True)
class HotKeys:
    """The values of `columns` that have too many rows for one task.

    These only affect partitioning. False positives and false negatives do not change the result.
    """

    columns: tuple[str, ...]
    values: frozenset[str] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.values)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.columns, self.values | other.values)

    def __sub__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.columns, self.values - other.values)

    @property
    def label(self) -> Column:
        """The row's key serialized as a non-null JSON string."""
        return F.to_json(F.struct(*self.columns))

    @property
    def holds_row(self) -> Column:
        """A predicate that matches rows with a hot key."""
        return self.label.isin(sorted(self.values)) if self.values else F.lit(False)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the session's row count threshold for hot keys."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate which keys are hot by sampling only the key columns, with minimal shuffling."""
    return find_hot_join_keys(df, None, columns)[0]


def has_uniform_keys(df: DataFrame, columns: Sequence[str]) -> bool:
    """Estimate whether all keys are infrequent enough to avoid skew, even in a join with another such table."""
    threshold = hot_key_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    counts = df.select(*columns).sample(fraction, seed=0).groupBy(*columns).count()
    return counts.filter(
        F.col("count") >= min(_MIN_CANDIDATE_ROWS, threshold * fraction)
    ).isEmpty()


def find_hot_join_keys(
    left: DataFrame | None, right: DataFrame | None, columns: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Estimate which join keys are hot, assigning each to the side where it has more rows.

    A key duplicated on both sides is measured by its join output rows. Sampling may miss it on the smaller side, so
    keys that are frequent on either side are counted exactly. Pass None for a side whose keys are unique.
    """
    empty_keys = HotKeys(tuple(columns))
    sides = [
        df.select(*columns, F.lit(is_left).alias("_is_left"))
        for df, is_left in ((left, True), (right, False))
        if df is not None
    ]
    if not sides:
        return empty_keys, empty_keys
    threshold = hot_key_rows(sides[0].sparkSession)
    if len(sides) == 1 and _estimated_bytes(sides[0]) < threshold * _BYTES_PER_KEY:
        return empty_keys, empty_keys
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)

    def collect_top_keys(df: DataFrame, size_expr: str, min_size: float) -> list[Row]:
        counts = df.groupBy(empty_keys.label.alias("label")).agg(
            F.expr("double(count_if(_is_left)) AS on_left"),
            F.expr("double(count_if(NOT _is_left)) AS on_right"),
        )
        key_sizes = counts.selectExpr(
            "label", "on_left >= on_right AS is_left", f"{size_expr} AS size"
        )
        return (
            key_sizes.filter(F.col("size") >= min_size)
            .orderBy(F.desc("size"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )

    combined = union_all(sides)
    sample = combined.sample(fraction, seed=0)
    if len(sides) == 1:
        top_keys = collect_top_keys(sample, "on_left + on_right", threshold * fraction)
    elif top_keys := collect_top_keys(
        sample, "on_left + on_right", min(_MIN_CANDIDATE_ROWS, threshold * fraction)
    ):
        candidates = combined.filter(
            HotKeys(
                empty_keys.columns, frozenset(row.label for row in top_keys)
            ).holds_row
        )
        top_keys = collect_top_keys(
            candidates, "greatest(on_left, on_right, on_left * on_right)", threshold
        )
    left_hot = HotKeys(
        empty_keys.columns, frozenset(row.label for row in top_keys if row.is_left)
    )
    return (
        left_hot,
        HotKeys(empty_keys.columns, frozenset(row.label for row in top_keys))
        - left_hot,
    )


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's files and other sources, or a very large value if any size is unknown."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def known_source_bytes(df: DataFrame) -> int:
    """Like `scanned_bytes`, but use the underlying sources of cached data and skip sources of unknown size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_bytes(df: DataFrame) -> int:
    """Compute the size in bytes of a DataFrame serialized as JSON."""
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def fits_broadcast(df: DataFrame, table_bytes: int | None = None) -> bool:
    """Return whether `df` is small enough to broadcast. Its size is computed unless `table_bytes` is given."""
    limit = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return (measure_bytes(df) if table_bytes is None else table_bytes) <= limit


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: str,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join to a dimension table, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(dim_df, table_bytes):
        return df.join(F.broadcast(dim_df), list(on), how)
    if not df.isStreaming:
        return lookup_join(df, dim_df, on, how, row_id)
    salted = df.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(_STREAM_PARTS)))
    replicated = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_STREAM_PARTS - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup table with few rows per key.

    `row_id` names a column that distinguishes rows with the same key.
    """
    return salted_join(
        df, lookup_df, on, how, left_id=row_id, left_hot=find_hot_keys(df, on)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    left_id: str,
    left_hot: HotKeys,
    right_id: str | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to distribute their rows across tasks.

    Each row with a hot key is assigned a salt bucket by hashing its ID, which is deterministic across task retries.
    Matching rows on the other side are replicated to every bucket. `right_hot` must be computed from `right` itself.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type {how!r}")
    on = list(on)
    right_hot = (right_hot or HotKeys(left_hot.columns)) - left_hot
    if not left_hot and not right_hot:
        return left.join(right, on, how)

    num_buckets = max(
        32, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))

    def add_salt(
        df: DataFrame,
        row_id: str | None,
        salted_keys: HotKeys,
        replicated_keys: HotKeys,
    ) -> DataFrame:
        row_salt = (
            F.pmod(F.xxhash64(row_id), F.lit(num_buckets)).cast("int")
            if salted_keys
            else F.lit(0)
        )
        salts = (
            F.when(salted_keys.holds_row, F.array(row_salt))
            .when(
                has_key & replicated_keys.holds_row,
                F.sequence(F.lit(0), F.lit(num_buckets - 1)),
            )
            .otherwise(F.array(F.lit(0)))
        )
        return df.withColumn("_salt", F.explode(salts))

    joined = add_salt(left, left_id, left_hot, right_hot).join(
        add_salt(right, right_id, right_hot, left_hot).withColumn(
            "_matched", F.lit(True)
        ),
        [*on, "_salt"],
        how,
    )
    if right_hot and how == "left":
        # A replicated left row always matches in at least one bucket, so drop its unmatched replicas.
        joined = joined.filter(
            F.col("_matched").isNotNull() | ~(has_key & right_hot.holds_row)
        )
    return joined.drop("_salt", "_matched")
