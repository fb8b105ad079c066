"""Cross-document line deduplication using an incremental index of sorted runs with tiered compaction.

Implemented entirely with built-in Spark SQL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.llm.columns import WHITE_SPACE, WORD_PATTERN, sort_merge_join, as_text
from marketlake.llm.lines import split_lines, explode_lines, row_key, remove_lines
from marketlake.operators.unions import union_all
from marketlake.session import freeze, scratch_path, shuffle_partitions, unique_name

HASH_BYTES = 16
# ``others`` is null in a line's first entry. Later entries list additional documents that contain the line.
RUN_COLUMNS = "line_hash binary, owner long, others array<long>"
RUN_FOLDER_PATTERN = re.compile(r"level(\d+)_batches(\d+)to(\d+)_buckets(\d+)_\w+")


@dataclass(frozen=True)
class SortedRun:
    """A persisted, sorted table of the line hashes added to the index by batches ``first`` to ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    name: str


class LineIndex:
    """Maps each line to its owner: the document with the largest id in the first batch containing the line.

    Runs are Parquet tables, bucketed and sorted by hash, so inserts and lookups can sort-merge join against
    them without shuffling the runs. Once a level has ``fan_in`` runs, they are compacted into one run at the
    next level. A run becomes visible when its write commits, and a compacted run supersedes its inputs, so the
    index can be reopened from ``folder`` after an interruption at any point. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be 2 or more")
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.fan_in = fan_in
        self.runs = self._stored_runs()
        self.buckets = (
            self.runs[0].buckets if self.runs else buckets or shuffle_partitions(spark)
        )

    def add(self, lines: DataFrame) -> None:
        """Index one batch of ``line_hash`` and ``id`` rows. Re-adding a batch leaves all owners unchanged."""
        new_df = (
            lines.groupBy("line_hash")
            .agg(F.max("id").alias("owner"))
            .repartition(self.buckets, "line_hash")
        )
        for run in self.runs:
            new_df = new_df.join(self._read(run).hint("merge"), "line_hash", "anti")
        self._append(new_df.withColumn("others", F.lit(None).cast("array<long>")))

    def copies(self, lines: DataFrame) -> DataFrame:
        """Return the already indexed ``lines`` that occur in a document other than their owner."""
        return _find_duplicate_lines(lines, self._shared_entries(lines)).drop("owner")

    def count_copies(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Return the :meth:`copies` of lines seen in at least ``min_documents`` documents across all calls so far.

        Documents are recorded by id, so repeating a call does not double-count them. Recording stops once a
        line reaches ``min_documents``, so use the same threshold for every call on an index.
        """
        min_copies = max(min_documents - 1, 1)
        entries = freeze(self._shared_entries(lines), "entries")
        duplicates = freeze(_find_duplicate_lines(lines, entries), "copies")
        stored = entries.select(
            "line_hash",
            "owner",
            F.explode("others").alias("id"),
            F.lit(False).alias("is_new"),
        )
        postings = stored.union(
            duplicates.select("line_hash", "owner", "id", F.lit(True))
        )
        postings = postings.groupBy("line_hash", "owner", "id").agg(
            F.bool_and("is_new").alias("is_new")
        )
        # Spark applies the window group limit in each task before the shuffle, so frequent lines don't cause skew.
        rank = F.row_number().over(
            Window.partitionBy("line_hash").orderBy("is_new", "id")
        )
        postings = freeze(
            postings.withColumn("place", rank).filter(F.col("place") <= min_copies),
            "holders",
        )

        new_entries = postings.filter("is_new").select(
            "line_hash", "owner", F.array("id").alias("others")
        )
        self._append(new_entries.repartition(self.buckets, "line_hash"))
        frequent_hashes = postings.filter(F.col("place") == min_copies).select(
            "line_hash"
        )
        return sort_merge_join(duplicates, frequent_hashes, "line_hash").drop("owner")

    def _shared_entries(self, lines: DataFrame) -> DataFrame:
        """Look up index entries, skipping hashes whose only occurrences in ``lines`` are in the owner document."""
        doc_id, owner = F.col("id"), F.col("owner")
        lookup = lines.groupBy("line_hash").agg(
            F.min(doc_id).alias("least"),
            F.max(doc_id).alias("most"),
            F.bool_or(doc_id.isNull()).alias("unnamed"),
        )
        lookup = lookup.repartition(self.buckets, "line_hash")
        entries = union_all(
            [
                lookup.join(self._read(run).hint("merge"), "line_hash")
                for run in self.runs
            ]
        )
        only_owner = owner.eqNullSafe(F.col("least")) & owner.eqNullSafe(F.col("most"))
        return entries.filter(
            ~only_owner | (F.col("unnamed") & owner.isNotNull())
        ).select("line_hash", owner, "others")

    def _append(self, entries: DataFrame) -> None:
        batch_id = self.runs[-1].last + 1 if self.runs else 0
        self.runs.append(self._write(entries, 0, batch_id, batch_id))
        while (
            len(tail := self.runs[-self.fan_in :]) == self.fan_in
            and tail[0].level == tail[-1].level
        ):
            compacted = self._union(tail).repartition(self.buckets, "line_hash")
            self.runs[-self.fan_in :] = [
                self._write(compacted, tail[0].level + 1, tail[0].first, batch_id)
            ]

    def _stored_runs(self) -> list[SortedRun]:
        matches = filter(
            None,
            map(
                RUN_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
            ),
        )
        all_runs = [SortedRun(*map(int, match.groups()), match[0]) for match in matches]
        runs: list[SortedRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = bool(runs) and run.first <= runs[-1].last
            if not is_superseded and files.exists(
                self.spark, f"{self.folder}/{run.name}/_SUCCESS"
            ):
                runs.append(run)
        return runs

    def _write(
        self, entries: DataFrame, level: int, first: int, last: int
    ) -> SortedRun:
        name = unique_name(f"level{level}_batches{first}to{last}_buckets{self.buckets}")
        writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(name, format="parquet", path=f"{self.folder}/{name}")
        self.spark.sql(f"DROP TABLE {name}")
        return SortedRun(level, first, last, self.buckets, name)

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run via an external table: bucketing metadata must come from the catalog, but only at plan time."""
        name = unique_name("line_run")
        location = f"{self.folder}/{run.name}".replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({RUN_COLUMNS}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def _union(self, runs: list[SortedRun]) -> DataFrame:
        return self.spark.read.schema(RUN_COLUMNS).parquet(
            *(f"{self.folder}/{run.name}" for run in runs)
        )


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    index: LineIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_kept_share: float = 0,
) -> DataFrame:
    """Remove duplicate lines from ``docs``, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. A normalized line of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in the one with the
    largest id. Documents are indexed in ``batches`` descending id ranges; the batch count does not affect the result.

    When reusing an ``index``, previously indexed lines keep their owner and document counts accumulate across
    calls. Documents that retain less than ``min_kept_share`` of their words are dropped entirely.

    Texts are never truncated. A null or empty text counts as one empty line and is left unchanged.
    A text with all of its lines removed becomes empty.
    Rows sharing an id count as one document. Rows with a null id count as one document with the smallest id.
    """
    spark = docs.sparkSession
    index = index or LineIndex(spark, scratch_path(spark, "line_index"))
    key = row_key(id_column, text_column)
    lines = explode_lines(docs, key, text_column).withColumn(
        "line", F.btrim("line", F.lit(WHITE_SPACE))
    )
    digest = F.unhex(F.sha2(F.translate("line", ascii_uppercase, ascii_lowercase), 256))
    long_lines = lines.filter(F.length("line") >= min_length)
    hashed = freeze(
        long_lines.select(
            *key, "line_no", F.substring(digest, 1, HASH_BYTES).alias("line_hash")
        ),
        "lines",
    )
    for batch_filter in _descending_id_ranges(hashed, batches):
        index.add(hashed.filter(batch_filter))

    duplicates = index.count_copies(hashed, min_documents).select(*key, "line_no")
    n_words = F.regexp_count(as_text(text_column), F.lit(WORD_PATTERN))
    original_count_column = unique_name("words")

    def build_metrics(removed_lines: Column) -> dict[str, Column]:
        return {
            "n_lines": F.size(split_lines(as_text(text_column))).cast("long"),
            "n_dropped": F.size(removed_lines).cast("long"),
            original_count_column: F.when(F.size(removed_lines) > 0, n_words),
        }

    result = remove_lines(docs, duplicates, key, text_column, build_metrics)
    if min_kept_share:
        result = result.filter(
            (F.col("n_dropped") == 0)
            | (n_words >= min_kept_share * F.col(original_count_column))
        )
    return result.drop(original_count_column)


def _find_duplicate_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    owners = entries.filter(F.col("others").isNull()).drop("others")
    return sort_merge_join(lines, owners, "line_hash").filter(
        ~F.col("id").eqNullSafe(F.col("owner"))
    )


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split ``lines`` into roughly equal batches, by descending id with nulls last."""
    if batches < 1:
        raise ValueError("batches must be 1 or more")
    quantiles = F.array(*(F.lit(i / batches) for i in range(batches)))
    bounds = lines.agg(F.approx_percentile("id", quantiles, 1000)).first()[0] or []
    predicates = [
        F.coalesce(F.col("id") >= bound, F.lit(False))
        for bound in sorted(set(bounds[1:]), reverse=True)
    ]
    return [
        wider & ~narrower
        for narrower, wider in pairwise([F.lit(False), *predicates, F.lit(True)])
    ]
