"""Summaries kept as mergeable partial aggregates, one folder per batch.

Spark cannot keep an exact distinct count in a streaming aggregation, and a
Parquet sink cannot update rows in place.  So a summary is stored in a form
that merges by addition.  Each batch writes one partial table grouped by
the summary key together with the columns whose distinct values are
counted (the buyer, or the product and category): per group a row count,
sums, exact decimal money and minimums.  Totals of a key are the sums over
its groups, and a distinct count is the number of distinct member values
over all batches, so a buyer seen in two batches counts once.  When
approximate counts suffice, the partial is grouped by the key alone and
carries a theta sketch of the members instead.

Each batch writes under `batch=<label>` in a single write, replacing what
an earlier attempt of the same label wrote, so replaying a batch changes
nothing; a batch counts once Spark's success marker is written, so a
stopped write never shows half a batch.

Compaction folds every live batch into one new batch and records the
labels it covers; readers then skip the covered batches, so the number of
folders a reader merges stays small however long the stream runs.  A
covered batch replayed later is still skipped, since its rows are already
in the compacted batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import MONEY_DECIMAL
from ordermart.sources.tables import SUCCESS_MARKER, list_dirs, path_exists

PARTIALS = "partials"
COVERS = "covers"
LG_NOM_ENTRIES = 16


class IncrementalSummary:
    """A keyed summary under `root` that batches of rows are folded into.

    `counts` are row counts, `sums` plain sums, `money` exact two-place sums,
    `mins` smallest values; `distinct` maps output names to the columns whose
    distinct values are counted exactly, `sketched` to columns estimated with
    theta sketches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys,
        counts=(),
        sums=(),
        money=(),
        mins=(),
        distinct=None,
        sketched=None,
        lg_nom_entries: int = LG_NOM_ENTRIES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.counts = list(counts)
        self.sums = list(sums)
        self.money = list(money)
        self.mins = list(mins)
        self.distinct = dict(distinct or {})
        self.sketched = dict(sketched or {})
        self.lg = lg_nom_entries
        self.members = list(dict.fromkeys(self.distinct.values()))

    def _grain(self) -> list[str]:
        return self.keys + self.members

    def _partial(self, rows: DataFrame) -> DataFrame:
        """One batch's rows aggregated to the key and member columns."""
        aggs: list[Column] = [F.count(F.lit(1)).alias(c) for c in self.counts]
        aggs += [F.sum(c).alias(c) for c in self.sums]
        aggs += [F.sum(F.col(c).cast(MONEY_DECIMAL)).alias(c) for c in self.money]
        aggs += [F.min(c).alias(c) for c in self.mins]
        aggs += [F.theta_sketch_agg(src, self.lg).alias(out) for out, src in self.sketched.items()]
        return rows.groupBy(*self._grain()).agg(*aggs)

    def _refold(self, partials: DataFrame, keys) -> DataFrame:
        """Partials re-aggregated to `keys`; sketches stay mergeable."""
        aggs: list[Column] = [F.sum(c).alias(c) for c in self.counts + self.sums + self.money]
        aggs += [F.min(c).alias(c) for c in self.mins]
        aggs += [F.theta_union_agg(out, self.lg).alias(out) for out in self.sketched]
        return partials.groupBy(*keys).agg(*aggs)

    def apply(self, rows: DataFrame, label) -> None:
        """Fold `rows` in as batch `label`; re-applying a label replaces it."""
        self._partial(rows).write.mode("overwrite").parquet(
            f"{self.root}/{PARTIALS}/batch={label}"
        )

    def committed(self) -> list[str]:
        """Labels of the batches whose partials are committed."""
        folder = f"{self.root}/{PARTIALS}"
        return sorted(
            d.split("=", 1)[1]
            for d in list_dirs(self.spark, folder)
            if d.startswith("batch=") and path_exists(self.spark, f"{folder}/{d}/{SUCCESS_MARKER}")
        )

    def labels(self) -> list[str]:
        """Committed labels not already folded into a committed compaction."""
        committed = self.committed()
        compactions = [lb for lb in committed if lb.startswith("compact-")]
        covered: set[str] = set()
        if compactions:
            rows = self._read(COVERS, compactions).select("label").distinct().collect()
            covered = {r.label for r in rows}
        return [lb for lb in committed if lb not in covered]

    def _read(self, name: str, labels) -> DataFrame:
        paths = [f"{self.root}/{name}/batch={lb}" for lb in labels]
        return self.spark.read.parquet(*paths)

    def compact(self) -> str:
        """Fold every live batch into one new batch; return its label."""
        labels = self.labels()
        if len(labels) < 2:
            return labels[0] if labels else ""
        label = f"compact-{labels[-1]}"
        part = f"batch={label}"
        self.spark.createDataFrame([(lb,) for lb in labels], "label string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/{COVERS}/{part}")
        self._refold(self._read(PARTIALS, labels), self._grain()).write.mode("overwrite").parquet(
            f"{self.root}/{PARTIALS}/{part}"
        )
        return label

    def merged(self) -> DataFrame:
        """The summary over every live batch, one row per key."""
        labels = self.labels()
        if not labels:
            raise FileNotFoundError(f"no batch applied under {self.root}")
        partials = self._read(PARTIALS, labels)
        aggs: list[Column] = [F.sum(c).alias(c) for c in self.counts + self.sums]
        aggs += [F.sum(c).cast("double").alias(c) for c in self.money]
        aggs += [F.min(c).alias(c) for c in self.mins]
        aggs += [
            F.theta_sketch_estimate(F.theta_union_agg(out, self.lg)).alias(out)
            for out in self.sketched
        ]
        aggs += [F.count_distinct(src).alias(out) for out, src in self.distinct.items()]
        return partials.groupBy(*self.keys).agg(*aggs)


def fold_stream(
    rows: DataFrame,
    fold,
    checkpoint: str,
    prepare=None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a stream that folds each micro-batch with `fold(rows, label)`.

    `prepare(batch, batch_id)` turns a micro-batch into summary rows
    (landing, staging and enrichment); the micro-batch id labels the batch, so a batch replayed
    after a restart replaces its own partials.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        prepared = prepare(batch, batch_id) if prepare else batch
        prepared = prepared.persist()
        try:
            # A batch that only repeats earlier deliveries carries no rows.
            if not prepared.isEmpty():
                fold(prepared, f"stream-{batch_id:012d}")
        finally:
            prepared.unpersist()

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()
