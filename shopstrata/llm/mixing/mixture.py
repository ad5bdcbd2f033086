"""Pack each source into token blocks and join the blocks to their assigned shard slots. Tokens are words."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shopstrata.llm.columns import bound, pack_columns, row_hash, words
from shopstrata.llm.draws import told_apart
from shopstrata.llm.mixing.schedule import (
    blocks_needed,
    allocate_token_budget,
    map_draws_to_blocks,
    permute_indices,
    sample_shard_counts,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import collect_bounded, create_small_dataframe, written

MAX_SOURCES = 1 << 16

_CELLS_PER_PARTITION = 4
_SLOTS_PER_BATCH = 1 << 16
_DOCUMENT_KEYS = ["source_no", "cell", "serial"]
_RUN_COLUMNS = (
    "shard",
    "shard_size",
    "first_place",
    "source_no",
    "source_size",
    "tokens",
    "first_draw",
    "count",
)

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]
"""A source-to-weight mapping (default 0), or a function of all sources, sorted by code point with null last."""


@dataclass(frozen=True)
class Mixture:
    """A mixing plan.

    ``placed`` holds each document's offset in its source's token stream, and ``slots`` assigns blocks to shard slots.
    """

    placed: DataFrame
    slots: DataFrame
    block_size: int

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target`` and the tokens ``taken`` (including repeats) per input row."""
        usage_df = (
            self._cuts().groupBy(_DOCUMENT_KEYS).agg(F.sum("count").alias("taken"))
        )
        return self.placed.join(usage_df, _DOCUMENT_KEYS, "left").selectExpr(
            "row.doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per document for each epoch that samples it.

        A fully sampled text is unchanged. Otherwise it is replaced by the sampled words, joined by spaces.
        """
        spans = sort_array(collect_list(struct("first", "count")))
        usage_df = (
            self._cuts()
            .groupBy(*_DOCUMENT_KEYS, "epoch")
            .agg(F.sum("count").alias("taken"), spans.alias("spans"))
        )
        excerpts = bound(
            words("row.text"),
            lambda tokens: transform(
                "spans", lambda span: F.slice(tokens, span["first"] + 1, span["count"])
            ),
        )
        text = when(expr("taken = size"), col("row.text")).otherwise(
            array_join(flatten(excerpts), " ")
        )
        updated_row = col("row").withField("text", text).alias("row")
        return (
            self.placed.join(usage_df, _DOCUMENT_KEYS)
            .select(updated_row)
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return training blocks as ``shard, slot, source, tokens``. Only an epoch's last block can be partial."""
        block_size = lit(self.block_size)
        start = col("start")

        def slice_block(tokens: Column, block: Column) -> Column:
            offset = greatest(block * block_size - start, lit(0))
            chunk = F.slice(
                tokens,
                (offset + 1).cast("int"),
                ((block + 1) * block_size - start - offset).cast("int"),
            )
            return struct(block.alias("block"), chunk.alias("tokens"))

        chunks = bound(
            words("row.text"),
            lambda tokens: transform(
                self._spanned(), lambda block: slice_block(tokens, block)
            ),
        )
        chunks_df = self.placed.filter("size > 0").select(
            "source_no", "row.source", "start", inline(chunks)
        )
        ordered_tokens = flatten(
            sort_array(collect_list(struct("start", "tokens")))["tokens"]
        )
        blocks_df = chunks_df.groupBy("source_no", "source", "block").agg(
            ordered_tokens.alias("tokens")
        )
        return blocks_df.join(self.slots, ["source_no", "block"]).selectExpr(
            "shard", "slot", "source", "slice(tokens, 1, int(length)) AS tokens"
        )

    def _spanned(self) -> Column:
        return expr(
            f"sequence(start DIV {self.block_size}, (start + size - 1) DIV {self.block_size})"
        )

    def _cuts(self) -> DataFrame:
        """Return the token span (``first`` offset and ``count``) that each slot takes from each of its documents."""
        non_empty_df = self.placed.filter("size > 0")
        chunks_df = non_empty_df.select(
            *_DOCUMENT_KEYS, "start", "size", explode(self._spanned()).alias("block")
        )
        start_sql = f"greatest(start, block * {self.block_size})"
        end_sql = f"least(start + size, block * {self.block_size} + length)"
        spans_df = chunks_df.join(self.slots, ["source_no", "block"]).selectExpr(
            *_DOCUMENT_KEYS,
            "epoch",
            f"int({start_sql} - start) AS first",
            f"int({end_sql} - {start_sql}) AS count",
        )
        return spans_df.filter("count > 0")


@dataclass(frozen=True)
class Mixer:
    """Samples ``share`` times the corpus token count by source weight, using each token at most ``max_epochs`` times."""

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_size: int = 1024
    shards: int = 24
    seed: int = 42

    def mix(self, docs: DataFrame, carried: Sequence[str] | None = None) -> Mixture:
        """Plan a mixture of documents by ``source``. Each source contributes its target, rounded to a whole token.

        Only the ``carried`` columns are shuffled (all by default); ``usage`` needs only ``doc_id``. Null is treated as
        a regular source, null and empty texts have size 0 and are never sampled, and duplicate rows count as separate
        documents. Empty input gives an empty mixture. The result is deterministic for the same rows and settings.
        """
        spark = docs.sparkSession
        layout_df = self._lay_out(docs, carried or docs.columns)
        cells_df = layout_df.groupBy("label", "cell").agg(F.sum("size").alias("size"))
        source_totals = collect_bounded(
            cells_df.groupBy("label").agg(F.sum("size").alias("size")),
            MAX_SOURCES,
            "sources",
        )
        size_by_label = dict(
            zip(
                source_totals["label"].to_pylist(),
                source_totals["size"].to_pylist(),
                strict=True,
            )
        )
        labels = sorted(size_by_label, key=lambda label: (not label, label))
        source_sizes = [size_by_label[label] for label in labels]
        weights = self._weights_of([label[1:] if label else None for label in labels])
        targets = allocate_token_budget(
            source_sizes, weights, self.share * sum(source_sizes), self.max_epochs
        )
        sources_df = create_small_dataframe(
            spark,
            zip(
                labels,
                range(len(labels)),
                source_sizes,
                map(float, targets),
                strict=True,
            ),
            {
                "label": "string",
                "source_no": "int",
                "source_size": "bigint",
                "target": "double",
            },
        )
        cell_offset = F.sum("size").over(
            Window.partitionBy("label").orderBy("cell")
        ) - col("size")
        offsets_df = cells_df.select("label", "cell", cell_offset.alias("before")).join(
            broadcast(sources_df), "label"
        )
        placed_df = lookup_join(layout_df, offsets_df, ["label", "cell"]).withColumn(
            "start", expr("before + upto - size")
        )
        return Mixture(
            placed_df,
            self._slots(spark, source_sizes, [round(target) for target in targets]),
            self.block_size,
        )

    def _weights_of(self, sources: list[Source]) -> Sequence[float]:
        if callable(self.weights):
            return self.weights(sources)
        return [self.weights.get(source, 0) for source in sources]

    def _lay_out(self, docs: DataFrame, carried: Sequence[str]) -> DataFrame:
        """Order each source by row hash and compute running token totals within each hash bucket (``cell``).

        Bucketing avoids sending a whole source to one task. ``label`` encodes the source as a non-null join key.
        """
        hashed_df = docs.select(
            pack_columns(carried),
            expr("coalesce('=' || source, '') AS label"),
            size(words("text")).cast("long").alias("size"),
            row_hash(docs.columns, self.seed).alias("draw"),
        )
        num_cells = _CELLS_PER_PARTITION * int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucketed_df = told_apart(hashed_df).withColumn(
            "cell", shiftright("draw", 64 - (num_cells - 1).bit_length())
        )
        window = (
            Window.partitionBy("label", "cell")
            .orderBy("draw")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_totals = {
            "serial": count("*").over(window),
            "upto": F.sum("size").over(window),
        }
        return written(bucketed_df.withColumns(running_totals).drop("draw"))

    def _slots(
        self, spark: SparkSession, source_sizes: list[int], targets: list[int]
    ) -> DataFrame:
        """Sample block counts per shard and source on the driver, then expand them into slots on the executors.

        The slots are materialised because Spark would otherwise estimate their size from the small table of counts
        and broadcast them however large they are.
        """
        runs_df = create_small_dataframe(
            spark,
            self._runs(source_sizes, targets),
            dict.fromkeys(_RUN_COLUMNS, "bigint"),
        )
        batches_df = runs_df.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_SLOTS_PER_BATCH})) AS skipped"
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            sum(targets) // (self.block_size * _SLOTS_PER_BATCH * 64),
        )
        schema = "shard int, slot bigint, source_no int, epoch bigint, block bigint, length bigint"
        repartitioned_df = batches_df.repartition(
            num_partitions, "shard", "source_no", "skipped"
        )
        return written(
            repartitioned_df.mapInArrow(
                partial(_fill_slots, self.block_size, self.seed), schema
            )
        )

    def _runs(
        self, source_sizes: list[int], targets: list[int]
    ) -> Iterator[tuple[int, ...]]:
        quotas = np.array(
            [
                blocks_needed(*pair, self.block_size)
                for pair in zip(targets, source_sizes, strict=True)
            ],
            np.int64,
        )
        draw_offsets = np.zeros_like(quotas)
        for shard, counts in enumerate(
            sample_shard_counts(quotas, self.shards, np.random.default_rng(self.seed))
        ):
            shard_size = counts.sum()
            slot_offsets = counts.cumsum() - counts
            for i in np.flatnonzero(counts):
                yield shard, shard_size, slot_offsets[i], i, source_sizes[i], targets[
                    i
                ], draw_offsets[i], counts[i]
            draw_offsets += counts


def _fill_slots(
    block_size: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each run (one source's blocks in one shard) into slots. A second permutation interleaves a shard's runs."""
    for run in (run for batch in batches for run in batch.to_pylist()):
        offsets = np.arange(
            run["skipped"], min(run["skipped"] + _SLOTS_PER_BATCH, run["count"])
        )
        epoch, block, length = map_draws_to_blocks(
            run["first_draw"] + offsets,
            run["source_size"],
            run["tokens"],
            block_size,
            seed,
            run["source_no"],
        )
        slot = permute_indices(
            run["first_place"] + offsets, run["shard_size"], seed, run["shard"]
        )
        shard, source_no = (
            np.full(len(offsets), run[name], np.int32)
            for name in ("shard", "source_no")
        )
        yield pa.record_batch(
            {
                "shard": shard,
                "slot": slot,
                "source_no": source_no,
                "epoch": epoch,
                "block": block,
                "length": length,
            }
        )
