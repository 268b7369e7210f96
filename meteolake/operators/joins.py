"""Join and grouping strategies that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from meteolake import session
from meteolake.workspace import materialize, materialize_measured

# Track hot keys by hash slot to bound the broadcast size regardless of how many there are.
# A key that collides with a hotter one just gets more salt values than it needs.
_HOT_SLOTS = 1 << 20

Solver = Callable[[DataFrame], DataFrame]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _column_size_sql(name: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return " + ".join(
            ["16", *(_column_size_sql(f"{name}.`{f.name}`", f.dataType) for f in dtype)]
        )
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(dtype, AtomicType):
        return "8"
    raise TypeError(f"cannot measure {name} of type {dtype.simpleString()}")


def _total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``df`` in bytes."""
    row_size = " + ".join(
        _column_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum(8L + {row_size}), 0)")


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with few rows per key and a measured size.

    Small lookups are broadcast. Otherwise both sides are shuffled, and each key whose fact rows
    exceed the per-task limit is salted across as many tasks as it needs. Detecting these hot keys
    requires an extra pass over the facts.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup from a DataFrame that is cheap to re-read."""
        return cls(df, tuple(keys), df.agg(_total_bytes(df)).first()[0])

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup from an expensive DataFrame, sizing it while writing to scratch space."""
        materialized, size_bytes = materialize_measured(df, "lookup", _total_bytes(df))
        return cls(materialized, tuple(keys), size_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size_bytes <= session.get_broadcast_threshold(
            self.rows.sparkSession
        )

    @property
    def _slot(self) -> Column:
        # Cast to the lookup's key types, since equal values of different types can hash differently.
        key_types = {
            key: self.rows.schema[key].dataType.simpleString() for key in self.keys
        }
        cast_keys = (col(key).try_cast(dtype) for key, dtype in key_types.items())
        return pmod(xxhash64(*cast_keys), lit(_HOT_SLOTS))

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this lookup. ``how`` must be ``inner`` or one of the left joins."""
        spark = facts.sparkSession
        if self.is_small:
            return facts.join(broadcast(self.rows), list(self.keys), how)
        salt_counts = facts.groupBy(*self.keys).agg(
            expr(f"ceil(count(*) / {session.rows_per_task(spark)}) AS _ways")
        )
        by_slot = salt_counts.filter("_ways > 1").groupBy(self._slot.alias("_slot"))
        hot_slots = broadcast(
            materialize(by_slot.agg(F.max("_ways").alias("_ways")), "hot-keys")
        )

        def add_salt_count(df: DataFrame) -> DataFrame:
            return df.join(hot_slots, self._slot == col("_slot"), "left").drop("_slot")

        # Hash the partition ID too, so exact duplicates spread out with the same salt on each retry.
        row_hash = xxhash64(spark_partition_id(), *facts.columns)
        salted = add_salt_count(facts).withColumn(
            "_salt", pmod(row_hash, expr("coalesce(_ways, 1)"))
        )
        replicated = add_salt_count(self.rows).withColumn(
            "_salt", expr("explode(sequence(0L, coalesce(_ways, 1) - 1))")
        )
        joined = salted.drop("_ways").join(
            replicated.drop("_ways"), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> Lookup | None:
    """Return keys over the per-task row limit, or None if there are none. Keys must be non-null."""
    key_counts = df.groupBy(*keys).count()
    oversized = key_counts.filter(
        f"count > {session.rows_per_task(df.sparkSession)}"
    ).drop("count")
    skewed_keys = Lookup.stored(oversized, keys)
    return skewed_keys if skewed_keys.size_bytes else None


def dispatch_by_group_size(
    df: DataFrame, skewed_keys: Lookup | None, in_place: Solver, distributed: Solver
) -> DataFrame:
    """Apply ``in_place`` to groups that fit in one task and ``distributed`` to skewed groups.

    Both must give the same result. ``distributed`` is slower but never moves a group into one task.
    """
    if skewed_keys is None:
        return in_place(df)
    in_place_result = in_place(skewed_keys.join(df, "left_anti"))
    return in_place_result.unionByName(distributed(skewed_keys.join(df, "left_semi")))


def repartition_by_task(df: DataFrame, split_by: str) -> DataFrame:
    """Repartition by the ``task`` column assigned by :func:`dispatch_by_duplication`.

    Windows and aggregates that include ``task`` in their keys reuse this shuffle. Since a task may
    receive two rows per key, each task is split in two by the parity of ``split_by``, an integer
    expression that is constant within a group.
    """
    reassigned = df.withColumn("task", expr(f"int(2 * task + pmod({split_by}, 2))"))
    return reassigned.repartitionById(
        2 * session.get_shuffle_partitions(df.sparkSession), "task"
    )


def dispatch_by_duplication(
    df: DataFrame,
    group: Sequence[str | Column],
    keys: Sequence[str],
    in_place: Callable[[DataFrame, int], DataFrame],
    combining: Solver,
    ungrouped: str = "false",
) -> DataFrame:
    """Add ``task``, each row's shuffle partition by ``group``, and choose a strategy per task.

    ``in_place`` receives a DataFrame and its row count, and performs that single shuffle without
    map-side aggregation. A first pass therefore estimates which tasks would receive more than two
    rows per distinct value of ``keys``, whether from one hot key or many duplicated keys. Their
    rows go to ``combining``, which gives the same result but aggregates before shuffling. Rows
    matching the SQL predicate ``ungrouped`` also go to ``combining``, with ``task`` set to -1.
    """
    num_partitions = session.get_shuffle_partitions(df.sparkSession)
    task = when(expr(ungrouped), -1).otherwise(
        pmod(F.hash(*group), lit(num_partitions))
    )
    tagged = df.select(task.alias("task"), "*")
    is_skewed = count("*") > 2 * approx_count_distinct(xxhash64(*keys))
    stats = (
        tagged.groupBy("task")
        .agg(count("*").alias("n"), is_skewed.alias("repeats"))
        .collect()
    )
    combining_tasks = {row.task for row in stats if row.repeats or row.task == -1}
    in_place_count = sum(row.n for row in stats if row.task not in combining_tasks)
    if not combining_tasks:
        return in_place(tagged, in_place_count)
    needs_combining = col("task").isin(combining_tasks)
    in_place_result = in_place(tagged.filter(~needs_combining), in_place_count)
    return in_place_result.unionByName(combining(tagged.filter(needs_combining)))
