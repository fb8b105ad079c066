"""Distributed ``lag`` and ``lead`` for groups too large for a single task.

Sort keys are sampled to choose boundaries for balanced range partitions, and the rows are shuffled once.
Each boundary is the key of an actual row and the inclusive upper bound of its partition. The first row in a
partition therefore has the previous boundary as its neighbour, so partitions can be processed independently.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.names import quote_name
from marketlake.session import shuffle_partitions

SAMPLES_PER_PARTITION = 128
# A hot key is randomly salted across several partitions, the first of which must receive one of its rows. With this
# many samples per partition, the probability that it doesn't is below 2 ** -64; smaller inputs need no salting.
MIN_SAMPLES_TO_SALT = 64
# Keys are embedded in the query plan as JSON, whose default formats only have millisecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a struct column ``name`` with the previous row's ``order_by`` values, or null for a group's first row.

    Rows are sorted ascending with nulls last, and ties count as separate rows. The keys are sampled
    eagerly, so ``df`` must return the same rows on every evaluation, as a stored table does.
    """
    return _with_adjacent_row(df, by, order_by, name, backwards=False)


def with_next(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Like :func:`with_previous`, but for the next row."""
    return _with_adjacent_row(df, by, order_by, name, backwards=True)


def _with_adjacent_row(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    backwards: bool,
) -> DataFrame:
    """Add the adjacent row's sort values. ``lead`` is computed as ``lag`` over the reversed sort order."""
    group_columns = list(map(quote_name, by))
    sort_columns = list(map(quote_name, order_by))
    key_fields = [f"{column} AS group_{i}" for i, column in enumerate(group_columns)]
    key_fields += [
        f"{column} IS NULL AS lacks_{i}, {column} AS value_{i}"
        for i, column in enumerate(sort_columns)
    ]
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = _partition_by_range(
        df, f"struct({', '.join(key_fields)})", num_partitions, backwards
    )

    order_sql = ", ".join(
        f"{column} {'DESC NULLS FIRST' if backwards else 'ASC NULLS LAST'}"
        for column in sort_columns
    )
    lag_sql = f"lag(struct({', '.join(sort_columns)})) OVER (PARTITION BY {', '.join(['_slice', *group_columns])} ORDER BY {order_sql})"
    same_group = [
        "_slice > 0",
        *(f"_cut.group_{i} <=> {column}" for i, column in enumerate(group_columns)),
    ]
    boundary_values = ", ".join(
        f"_cut.value_{i} AS {column}" for i, column in enumerate(sort_columns)
    )
    neighbour_sql = f"coalesce({lag_sql}, IF({' AND '.join(same_group)}, struct({boundary_values}), NULL))"
    return partitioned_df.withColumn(name, F.expr(neighbour_sql)).drop("_slice", "_cut")


def _partition_by_range(
    df: DataFrame, key_sql: str, num_partitions: int, backwards: bool = False
) -> DataFrame:
    """Range-partition ``df`` by ``key_sql``, adding the partition id ``_slice`` and the previous boundary ``_cut``.

    A hot key that spans several partitions appears as repeated boundaries, and its rows are salted across them.
    """
    sample = _sample_sorted_keys(
        df, key_sql, num_partitions * SAMPLES_PER_PARTITION, backwards
    )
    bounds = [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]
    salt_counts = Counter(
        bounds if len(sample) >= num_partitions * MIN_SAMPLES_TO_SALT else set(bounds)
    )
    bounds_json = ",".join(
        f'{{"key":{bound},"width":{salt_counts[bound]}}}' for bound in bounds
    )
    bounds_type = (
        df.selectExpr(f"array(struct({key_sql} AS key, 0 AS width))").schema[0].dataType
    )
    bounds_array = F.from_json(
        F.lit(f"[{bounds_json}]"), bounds_type, JSON_TIMESTAMP_OPTIONS
    )

    # Binary search for the number of boundaries that precede the row's key.
    keyed_df = df.withColumns(
        {"_cuts": bounds_array, "_key": F.expr(key_sql), "_slice": F.lit(0)}
    )
    for power in reversed(range(len(bounds).bit_length())):
        is_before = (
            f"get(_cuts, _slice + {2**power - 1}).key {'>' if backwards else '<'} _key"
        )
        keyed_df = keyed_df.withColumn(
            "_slice", F.expr(f"_slice + IF({is_before}, {2**power}, 0)")
        )
    if max(salt_counts.values(), default=1) > 1:
        # Sort before salting so that a retried task assigns the same keys to the same partitions.
        salted_id_sql = "_slice + IF(get(_cuts, _slice).key = _key, int(rand(0) * get(_cuts, _slice).width), 0)"
        keyed_df = keyed_df.sortWithinPartitions("_key").withColumn(
            "_slice", F.expr(salted_id_sql)
        )
    partitioned_df = keyed_df.drop("_cuts", "_key").repartitionById(
        num_partitions, "_slice"
    )
    return partitioned_df.withColumn(
        "_cut", F.get(bounds_array, F.col("_slice") - 1)["key"]
    )


def _sample_sorted_keys(
    df: DataFrame, key_sql: str, sample_size: int, backwards: bool
) -> list[str]:
    """Sample about ``sample_size`` keys and return them as JSON strings in Spark's sort order."""
    sample_df = df.selectExpr(f"{key_sql} AS key").sample(
        min(1.0, sample_size / max(df.count(), 1)), seed=0
    )
    sorted_keys = F.sort_array(F.collect_list("key"), asc=not backwards)
    ((json_keys,),) = sample_df.agg(
        F.transform(sorted_keys, lambda key: F.to_json(key, JSON_TIMESTAMP_OPTIONS))
    ).collect()
    return json_keys
