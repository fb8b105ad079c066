"""Mixing sources to target weights, fitting each source's budget with whole documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, as_text, with_lookup_columns, split_words
from marketlake.session import freeze, create_small_df

# The knapsack table has a cell per token of budget, so it is left at most about this much to fit.
KNAPSACK_TOKENS = 1 << 16
QUOTA_SCHEMA = "source string, size long, documents long, source_size long, target double, passes long, extra long"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budget_ratio: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each, and with ``size``, ``source_size`` and ``target``.

    ``size`` gives a document's tokens, by default its words. The sources share ``budget_ratio`` times all tokens
    by their ``weights``, a mapping or a table of ``source`` and ``weight``. No target exceeds ``max_repeats``
    times its source's size; the excess goes to the other sources, again by weight.

    A source is taken whole as often as that fits its target. For the rest, ``fit_budget`` says how many documents
    of each exact size to take once more, and a hash of ``seed``, id and text says which. Reruns agree.

    Null is a source like any other. A source without a positive weight gives nothing, and neither does a document
    of size 0, such as a null or empty text. Repeated rows all count, and are taken or left together.
    """
    if budget_ratio < 0 or max_repeats < 1:
        raise ValueError(
            "budget_ratio must not be negative, and max_repeats must be 1 or more"
        )
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_small_df(
            docs.sparkSession, rows, "source string, weight double"
        )
    size = (
        F.size(split_words(as_text(text_column)))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    classes = {"source": F.col(source_column).cast("string"), "size": size.cast("long")}
    draw = F.xxhash64(F.lit(seed), as_id(id_column), as_text(text_column))

    drawn = freeze(
        docs.select(
            *(value.alias(name) for name, value in classes.items()), draw.alias("draw")
        ),
        "sizes",
    )
    histogram = freeze(
        drawn.groupBy("source", "size").agg(F.count("*").alias("documents")),
        "histogram",
    )
    targets = _compute_source_targets(histogram, weights, budget_ratio, max_repeats)
    planned = with_lookup_columns(
        histogram,
        targets,
        {"source": F.col("source")},
        lambda found: {name: found[name] for name in targets.columns},
    )

    def quotas_of(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        source_size = source["source_size"][0].as_py()
        target = round(source["target"][0].as_py())
        passes, rest = divmod(target, source_size) if source_size else (0, 0)
        extra = fit_budget(
            source["size"].to_numpy(), source["documents"].to_numpy(), rest, seed
        )
        return source.append_column(
            "passes", [np.full(len(source), passes)]
        ).append_column("extra", [extra])

    quotas = freeze(
        planned.groupBy("source").applyInArrow(quotas_of, QUOTA_SCHEMA), "quotas"
    )
    plan = freeze(_with_sampling_cutoffs(quotas, drawn), "plan")

    def decision(quota: Column) -> dict[str, Column]:
        once_more = F.coalesce(own_draw <= quota["last_draw"], F.lit(False))
        copies = F.when(
            quota["size"] > 0, quota["passes"] + once_more.cast("long")
        ).otherwise(0)
        return {
            **{name: quota[name] for name in ("size", "source_size", "target")},
            "copies": copies,
        }

    # Drawing ahead of the join spares it the texts wherever the caller doesn't need them.
    own_draw = F.col("copies")
    return with_lookup_columns(docs.withColumn("copies", draw), plan, classes, decision)


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as it is taken, numbered from 1 in ``copy_no``."""
    return mixed.filter("copies > 0").withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.col("copies")))
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """How many of the ``counts`` documents of each size to take so that their sizes add up to ``budget``.

    All but the last ``KNAPSACK_TOKENS`` are filled with the same share of every size, which keeps the source's
    distribution of lengths. A bounded knapsack over the documents left then gets as near as they allow.
    """
    order = (
        np.random.default_rng(abs(seed)).permutation(np.flatnonzero(sizes > 0)).tolist()
    )
    taken = np.zeros(len(sizes), np.int64)
    bulk = max(0, budget - KNAPSACK_TOKENS)
    total = int(sizes @ counts)
    passed = filled = 0
    for at in order:
        size, count = int(sizes[at]), int(counts[at])
        passed += size * count
        taken[at] = min(count, (passed * bulk // total - filled) // size)
        filled += size * int(taken[at])
    lots = [
        (at, lot) for at in order for lot in _binary_split(int(counts[at] - taken[at]))
    ]
    for chosen in _closest_subset_sum(
        [lot * int(sizes[at]) for at, lot in lots], budget - filled
    ):
        at, lot = lots[chosen]
        taken[at] += lot
    return taken


def _binary_split(count: int) -> Iterator[int]:
    """Lots of 1, 2, 4 and so on, and a remainder, from which every number up to ``count`` can be made."""
    lot = 1
    while count > 0:
        yield min(lot, count)
        count, lot = count - lot, 2 * lot


def _closest_subset_sum(weights: list[int], wanted: int) -> Iterator[int]:
    """The positions of the weights whose sum is nearest to ``wanted``; of two such sums, the smaller."""
    reached = np.zeros(2 * wanted + 1, bool)
    reached[0] = True
    last_item = np.zeros(len(reached), np.int32)
    for item, weight in enumerate(weights):
        if reached[wanted]:
            break
        if weight < len(reached):
            new_sums = np.flatnonzero(reached[:-weight] & ~reached[weight:]) + weight
            reached[new_sums], last_item[new_sums] = True, item
    sums = np.flatnonzero(reached)
    total = sums[np.abs(sums - wanted).argmin()]
    while total:
        yield last_item[total]
        total -= weights[last_item[total]]


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """``source_size`` and ``target`` per source, worked out over one row for each.

    Sources reach their limits in the order of limit per weight. Each prefix of that order, taken as the
    sources at their limits, gives a number of tokens per weight for the others, and the largest is the true one.
    """
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = with_lookup_columns(
        sizes,
        weights,
        {"source": F.col("source")},
        lambda found: {"weight": F.greatest(found["weight"], F.lit(0.0))},
    )
    limit = max_repeats * F.col("source_size")
    weight = F.col("weight")
    order = Window.orderBy(F.try_divide(limit, weight).asc_nulls_last(), "source")
    everything = Window.partitionBy()
    budget = budget_ratio * F.sum("source_size").over(everything)
    at_limit = F.coalesce(
        F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    backwards = Window.orderBy(
        F.try_divide(limit, weight).desc_nulls_first(), F.desc("source")
    )
    open_weight = F.sum(weight).over(
        backwards.rowsBetween(Window.unboundedPreceding, 0)
    )
    levels = sources.withColumn("level", F.try_divide(budget - at_limit, open_weight))
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return levels.select(
        "source",
        "source_size",
        F.least(limit.cast("double"), level * weight).alias("target"),
    )


def _with_sampling_cutoffs(quotas: DataFrame, drawn: DataFrame) -> DataFrame:
    """``quotas`` with ``last_draw``: the draw in place ``extra`` among the documents of that source and size.

    The draws of a class are counted in as many equal ranges as the root of its size, and only the range that
    holds the wanted place is sorted. So even a class with a third of all rows never meets in one task.
    """
    keys = {"source": F.col("source"), "size": F.col("size")}

    def place(quota: Column) -> dict[str, Column]:
        share = F.col("draw") / 2.0**64 + 0.5
        return {
            "extra": quota["extra"],
            "range": F.floor(share * F.ceil(F.sqrt(quota["documents"]))),
        }

    ranged = with_lookup_columns(drawn, quotas, keys, place).filter("extra > 0")
    counted = ranged.groupBy(*keys, "extra", "range").count()
    up_to = F.sum("count").over(Window.partitionBy(*keys).orderBy("range"))
    places = counted.withColumn("place", F.col("extra") - (up_to - F.col("count")))
    wanted = places.filter(F.col("place").between(1, F.col("count"))).select(
        *keys, "range", "place"
    )
    inside = with_lookup_columns(
        ranged,
        wanted,
        {**keys, "range": F.col("range")},
        lambda found: {"place": found["place"]},
    )
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("draw"))
    numbered = inside.dropna(subset="place").withColumn("number", number)
    last_draws = numbered.filter("number = place").select(*keys, "draw")
    return with_lookup_columns(
        quotas, last_draws, keys, lambda found: {"last_draw": found["draw"]}
    )
