"""A globally sorted index of the captures in WARC archives, merged from one sorted run per archive."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog.task_files import map_files
from marketlake.llm.ragged import run_starts
from marketlake.llm.warc import RECORD_SCHEMA, parse_archive, to_spark_schema
from marketlake.session import freeze, shuffle_partitions

CAPTURE_SCHEMA = pa.schema(
    [
        pa.field("url_key", pa.string()),
        *(field for field in RECORD_SCHEMA if field.name != "payload"),
    ]
)
# Archive and offset break ties, and let range partitioning split a frequently captured URL across partitions.
INDEX_ORDER = ("url_key", "captured_at", "archive", "offset")
WEB_URL_PATTERN = re.compile(
    r"https?://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.DOTALL,
)
DEFAULT_PORTS = (None, "", "80", "443")


def build_capture_index(
    spark: SparkSession, archive_dir: str, captures_per_shard: int = 200_000
) -> DataFrame:
    """Return one row per capture in ``archive_dir``, with the ``CAPTURE_SCHEMA`` columns, ``shard`` and ``position``.

    Sorting by ``shard`` and ``position`` orders the rows by URL key and capture time, so each URL's history is
    contiguous. Each archive is sorted independently and stored as a run. The runs are then range-partitioned into
    shards of up to roughly ``captures_per_shard`` rows, and each shard merges its run segments with a loser tree.
    Payloads are never shuffled. Duplicate captures are kept, and a directory with no records yields an empty index.
    """
    run_schema = to_spark_schema(CAPTURE_SCHEMA) + ", position long"
    runs = freeze(
        map_files(
            spark.read.load(archive_dir, format="binaryFile"),
            _build_sorted_run,
            run_schema,
        ),
        "capture_runs",
    )
    num_shards = max(
        shuffle_partitions(spark), math.ceil(runs.count() / captures_per_shard)
    )
    merged = runs.repartitionByRange(num_shards, *INDEX_ORDER).mapInArrow(
        _merge_shard, run_schema + ", shard long"
    )
    return freeze(merged, "capture_index")


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same URL key as ``url``, oldest first."""
    return index.filter(F.col("url_key") == url_key(url)).orderBy("shard", "position")


def url_key(url: str) -> str:
    """The sort key of a URL: ``https://www.Example.com/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``.

    Reversing the host puts a site's pages next to each other. Anything but a web URL is its own key, in lower case.
    """
    match = WEB_URL_PATTERN.fullmatch(url.lower())
    if match is None:
        return url.lower()
    host, port, path, query = match.groups()
    site = ",".join(reversed(host.split("."))) + (
        "" if port in DEFAULT_PORTS else f":{port}"
    )
    return f"{site}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Yield a stable k-way merge of the sorted ``runs``, breaking ties in favour of earlier runs.

    Each internal node of the tournament tree stores the loser of its comparison. When the winning run advances,
    only its leaf-to-root path is updated, at one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def next_entry(run_idx: int) -> tuple:
        """Advance a run and return its tree entry. Exhausted runs sort last."""
        for item in iterators[run_idx]:
            return False, item, run_idx
        return True, run_idx, run_idx

    losers: list[tuple] = [()] * num_runs
    winners = losers + [next_entry(run_idx) for run_idx in range(num_runs)]
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, item, run_idx = winner
        yield item
        winner = next_entry(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _build_sorted_run(path: str, content: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    records = parse_archive(path, content)
    captures = [
        {**record, "url_key": url_key(record["url"]), "payload": None}
        for record in records
    ]
    run = pa.RecordBatch.from_pylist(captures, CAPTURE_SCHEMA).sort_by(
        [(name, "ascending") for name in INDEX_ORDER]
    )
    yield run.append_column("position", pa.array(np.arange(len(run))))


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (shard_batches := list(batches)):
        return
    # A shuffle does not preserve row order, so restore the order of each run first.
    shard = pa.Table.from_batches(shard_batches).sort_by(
        [("archive", "ascending"), ("position", "ascending")]
    )
    archive_ids = (
        shard["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    keys = list(
        zip(
            shard["url_key"].to_pylist(),
            shard["captured_at"].cast("int64").to_pylist(),
            range(len(shard)),
        )
    )
    runs = [
        keys[start:end]
        for start, end in pairwise([*run_starts(archive_ids), len(keys)])
    ]
    merged = shard.take(
        [row_idx for _, _, row_idx in loser_tree_merge(runs)]
    ).drop_columns("position")
    merged = merged.append_column("position", [np.arange(len(merged))])
    yield from merged.append_column(
        "shard", [np.full(len(merged), TaskContext.get().partitionId())]
    ).to_batches()
