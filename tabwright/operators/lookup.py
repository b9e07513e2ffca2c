"""Many-to-one joins that stay balanced regardless of lookup size and join key skew.

Nearly every feature is a per-key table joined back to the input. Such a table grows with the data,
and Spark estimates its size poorly after an ``explode`` or an aggregation. A ``Lookup`` is
therefore materialized once and measured. Small lookups are broadcast. Large ones use a shuffle
join, with hot keys salted to spread their rows over several tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from tabwright.operators.anchors import PARTITION_COLUMN
from tabwright.runtime import (
    run_concurrently,
    materialize,
    materialize_with_aggregates,
    get_parallelism,
    create_small_dataframe,
)

BROADCAST_LIMIT_SETTING = "spark.tabwright.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

SALT_COLUMN = "_salt"
SHARD_COLUMN = "_shard"

# Hot keys are detected from a sample. This affects only partitioning, never which rows are returned.
SKEW_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLES = 50
SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and its measured size in bytes.

    If ``null_safe`` is set, null keys match each other; otherwise they match nothing.
    """

    rows: DataFrame
    on: tuple[str, ...]
    size: int
    null_safe: bool = False


@dataclass(frozen=True)
class SaltedPartitioning:
    """Hash partitioning by ``key`` into ``tasks`` partitions, with ``hot`` keys salted across several.

    Partitioned rows can be joined to a lookup on this key without being reshuffled, even after
    they are exploded.
    """

    key: str
    hot: dict[int, int]
    tasks: int

    def mark(self, df: DataFrame) -> DataFrame:
        """Add each row's target partition ID as ``PARTITION_COLUMN``."""
        return self._with_place(with_salt(df, [self.key], self.hot))

    def move(self, df: DataFrame) -> DataFrame:
        """Repartition rows by the partition ID in ``PARTITION_COLUMN``."""
        return df.repartitionById(self.tasks, PARTITION_COLUMN)

    def attach(
        self, partitioned_df: DataFrame, lookup: Lookup, spillable: bool = False
    ) -> DataFrame:
        """Left join a lookup, shuffling only the lookup side. The key types must match.

        A shuffled hash join avoids a sort but keeps its hash table in memory. A sort-merge join is
        used instead if ``spillable`` is set or the lookup rows for a single key are too large.
        """
        if not spillable:
            max_count, total_count = (
                lookup.rows.groupBy(self.key)
                .count()
                .agg(F.max("count"), F.sum("count"))
                .first()
            )
            spillable = (
                bool(total_count)
                and lookup.size * max_count / total_count > DEFAULT_BROADCAST_LIMIT
            )
        salts = sequence(lit(0), least("_shards", lit(self.tasks)) - 1)
        replicated_df = (
            _with_shard_counts(lookup.rows, [self.key], self.hot)
            .withColumn(SALT_COLUMN, explode(salts))
            .drop("_shards")
        )
        copartitioned_df = self.move(self._with_place(replicated_df)).hint(
            "merge" if spillable else "shuffle_hash"
        )
        return _join_on_keys(
            partitioned_df,
            copartitioned_df,
            (PARTITION_COLUMN, *lookup.on),
            lookup.null_safe,
            "left",
        )

    def _with_place(self, salted_df: DataFrame) -> DataFrame:
        partition_id = pmod(
            F.hash(self.key).cast("long") + col(SALT_COLUMN), lit(self.tasks)
        )
        return salted_df.withColumn(PARTITION_COLUMN, partition_id.cast("int")).drop(
            SALT_COLUMN
        )


def build_lookup(df: DataFrame, on: Sequence[str], null_safe: bool = False) -> Lookup:
    """Materialize a per-key table as a ``Lookup``, measuring its size in the same job."""
    materialized_df, (size,) = materialize_and_measure(df, [lit(True)])
    return Lookup(materialized_df, tuple(on), size, null_safe)


def build_lookups(*dfs: DataFrame) -> list[Lookup]:
    """Build lookups concurrently, using each table's last column as the value and the rest as the join key."""
    return run_concurrently(
        dfs[0].sparkSession, lambda df: build_lookup(df, df.columns[:-1]), dfs
    )


def split_lookups_by_size(
    materialized_df: DataFrame,
    group_col: str,
    on: Sequence[str],
    broadcast_share: float = 1.0,
) -> tuple[list, Lookup, Lookup]:
    """Split a materialized table into the smallest groups that fit in one broadcast and the remainder.

    ``group_col`` must have low cardinality. Returns its values for the small groups, a null-safe
    lookup of those groups, and a null-safe lookup of the remainder.
    """
    sizes_df = materialized_df.groupBy(group_col).agg(
        F.sum(_estimate_row_bytes(materialized_df)).alias("size")
    )
    sizes = dict(sorted(sizes_df.collect(), key=lambda row: row.size))
    limit = broadcast_share * get_broadcast_limit(materialized_df.sparkSession)
    small_groups = [
        group
        for group, total in zip(sizes, accumulate(sizes.values()), strict=True)
        if total <= limit
    ]
    is_small = col(group_col).isin(small_groups)
    small_size = sum(map(sizes.get, small_groups))
    # Give the remainder the size of the whole table so that it never triggers a second broadcast.
    large_lookup = Lookup(
        materialized_df.filter(~is_small),
        tuple(on),
        sum(sizes.values()),
        null_safe=True,
    )
    return (
        small_groups,
        Lookup(materialized_df.filter(is_small), tuple(on), small_size, null_safe=True),
        large_lookup,
    )


def materialize_and_measure(
    df: DataFrame, conditions: Sequence[Column]
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and, in the same job, estimate the bytes of the rows matching each condition."""
    row_bytes = _estimate_row_bytes(df)
    return materialize_with_aggregates(
        df, [zeroifnull(F.sum(when(condition, row_bytes))) for condition in conditions]
    )


def attach(
    df: DataFrame, *lookups: Lookup, how: str = "left", broadcast_share: float = 1.0
) -> DataFrame:
    """Join each lookup to ``df``, which must contain all of their join keys.

    A left join keeps every row exactly once; ``inner`` and ``left_anti`` filter by the keys.
    In plans with many lookups, use ``broadcast_share`` to cap each at a fraction of the broadcast limit.
    """
    limit = broadcast_share * get_broadcast_limit(df.sparkSession)
    large_lookups = [lookup for lookup in lookups if lookup.size > limit]
    sample_df = _sample_keys(
        df, sorted({key for lookup in large_lookups for key in lookup.on})
    )
    if len(large_lookups) > 1:
        sample_df = materialize(sample_df)
    for lookup in lookups:
        if lookup.size <= limit:
            df = _join_on_keys(
                df, broadcast(lookup.rows), lookup.on, lookup.null_safe, how
            )
        else:
            df = _shuffle_join(
                df, lookup, _find_hot_keys_in_sample(sample_df, lookup.on), how
            )
    return df


def join_large_table(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``attach`` but never broadcast, for lookup tables that grow in proportion to ``df``."""
    return attach(
        df, Lookup(materialize(lookup_df), tuple(on), size=sys.maxsize), how=how
    )


def with_salt(df: DataFrame, on: Sequence[str], hot_keys: dict[int, int]) -> DataFrame:
    """Add ``SALT_COLUMN``, which distributes each hot key's rows across its shards and is 0 for other keys."""
    return (
        _with_shard_counts(df, on, hot_keys)
        .withColumn(SALT_COLUMN, pmod(row_hash(df), col("_shards")))
        .drop("_shards")
    )


def with_bounded_shards(df: DataFrame, on: Sequence[str], max_rows: int) -> DataFrame:
    """Add ``SHARD_COLUMN``, a hash that splits each key's rows into shards of up to roughly ``max_rows``."""
    key_hash = xxhash64(*on)
    num_shards = ceil(F.count("*") / (SKEW_SAMPLE_FRACTION * max_rows)).alias("_shards")
    hot_keys_df = (
        _sample_keys(df, on)
        .groupBy(key_hash.alias(SHARD_COLUMN))
        .agg(num_shards)
        .filter(col("_shards") > 1)
    )
    joined_df = attach(
        df.withColumn(SHARD_COLUMN, key_hash), build_lookup(hot_keys_df, [SHARD_COLUMN])
    )
    salt = pmod(row_hash(df), coalesce("_shards", lit(1)))
    return joined_df.withColumn(SHARD_COLUMN, xxhash64(SHARD_COLUMN, salt)).drop(
        "_shards"
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum lookup size to broadcast in bytes, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its shard count.

    A key is hot if it has more than one task's share of the rows, so there are fewer hot keys than tasks.
    """
    return _find_hot_keys_in_sample(_sample_keys(df, on), on)


def row_hash(df: DataFrame) -> Column:
    """Hash each row's scalar values. Unlike a random salt, this is deterministic across task retries."""
    return F.hash(
        *(field.name for field in df.schema if _holds_scalars(field.dataType))
    )


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).sample(SKEW_SAMPLE_FRACTION, seed=0)


def _find_hot_keys_in_sample(sample_df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    num_tasks = get_parallelism(sample_df.sparkSession)
    hashes_df = sample_df.select(xxhash64(*on).alias("key_hash"))
    # The rollup's grand total is the largest count, so it sorts first.
    counts = (
        hashes_df.rollup("key_hash")
        .count()
        .orderBy(desc("count"), "key_hash")
        .take(num_tasks + 1)
    )
    if not counts:
        return {}
    rows_per_task = counts[0]["count"] / num_tasks
    return {
        key_hash: math.ceil(SHARDS_PER_TASK * count / rows_per_task)
        for key_hash, count in counts[1:]
        if count > max(rows_per_task, MIN_HOT_KEY_SAMPLES)
    }


def _holds_scalars(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_holds_scalars(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType)


def _with_shard_counts(
    df: DataFrame, on: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    shard_counts_df = create_small_dataframe(
        df.sparkSession, hot_keys.items(), "_key_hash long, _shards int"
    )
    joined_df = df.join(
        broadcast(shard_counts_df), xxhash64(*on) == col("_key_hash"), "left"
    )
    return joined_df.drop("_key_hash").fillna({"_shards": 1})


def _shuffle_join(
    df: DataFrame, lookup: Lookup, hot_keys: dict[int, int], how: str
) -> DataFrame:
    if not hot_keys:
        return _join_on_keys(
            df, lookup.rows.hint("merge"), lookup.on, lookup.null_safe, how
        )
    # Equal keys have the same hash only if they have the same type.
    cast_lookup_df = lookup.rows.withColumns(
        {
            key: col(key).cast(df.schema[key].dataType.simpleString())
            for key in lookup.on
        }
    )
    replicated_df = (
        _with_shard_counts(cast_lookup_df, lookup.on, hot_keys)
        .withColumn(SALT_COLUMN, explode(sequence(lit(0), col("_shards") - 1)))
        .drop("_shards")
    )
    salted_df = with_salt(df, lookup.on, hot_keys)
    joined_df = _join_on_keys(
        salted_df,
        replicated_df.hint("merge"),
        (*lookup.on, SALT_COLUMN),
        lookup.null_safe,
        how,
    )
    return joined_df.drop(SALT_COLUMN)


def _join_on_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool, how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        (
            col(key).eqNullSafe(col(alias))
            if null_safe and key != PARTITION_COLUMN
            else col(key) == col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(16),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a broadcast hash table row."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, AtomicType):
        return lit(8)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = (4 if data_type.elementType == FloatType() else 8) * array_size(
            value
        )
    else:
        payload_bytes = 4 * octet_length(value.cast("string"))
    return 16 + coalesce(payload_bytes, lit(0))
