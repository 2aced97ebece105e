"""Mix data sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

Each source's documents are concatenated in a seeded order, repeated up to the repeat limit, and split into blocks.
Each position in the mix is a seat, allocated to the source with the highest quotient. The method is house-monotone
(adding seats never reassigns earlier ones), so every prefix of the seats is itself a valid apportionment. Splitting
the seats into shards therefore gives each shard integer quotas in the target proportions.

Everything uses the DataFrame API. Ranks and running sums are computed in slices, so even a very large source is
never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    join_annotations,
    doc_key,
    get_shuffle_partitions,
    materialise,
    text_or_empty,
)
from tillwatch.operators.running import with_running_aggregates, running_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The block size is reduced if the average source would get fewer blocks than this, to keep sources near their targets.
MIN_BLOCKS_PER_SOURCE = 1000
_RANGE_CHUNK_SIZE = 1000


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Sizes are in words. Rows with the same id, text and source count as one document."""

    block_words: int
    sources: DataFrame
    """One row per source: ``source``, ``source_size``, ``weight`` and ``target``."""
    blocks: DataFrame
    """One row per ``seat`` (zero-based), with its ``shard`` and the ``source`` and ``block`` assigned to it."""
    pieces: DataFrame
    """Document spans in each block: ``shard``, ``seat``, ``source``, ``doc``, ``first_word`` and ``n_words``."""
    documents: DataFrame
    """``source``, ``doc``, ``n_rows``, ``size`` (words per row) and ``taken`` (words sampled per row)."""

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def per_row(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row."""
        sources = self.sources.withColumnRenamed("source", "origin")
        joined = self.documents.join(
            sources, F.col("source").eqNullSafe(F.col("origin"))
        )
        exploded = _explode_ranges(_split_into_ranges(joined, "n_rows"), "row")
        return exploded.select(
            F.col("doc.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _split_into_ranges(df: DataFrame, count_col: str) -> DataFrame:
    """Split ``[0, count_col)`` into bounded ranges for each row, since a large count would not fit in one array."""
    last_index = F.col(count_col) - 1
    ranges = df.filter(last_index >= 0).withColumn(
        "run_first",
        F.explode(F.sequence(F.lit(0), last_index, F.lit(_RANGE_CHUNK_SIZE))),
    )
    return ranges.withColumn(
        "run_last", F.least(F.col("run_first") + _RANGE_CHUNK_SIZE - 1, last_index)
    )


def _explode_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    return ranges.withColumn(
        output_col, F.explode(F.sequence("run_first", "run_last"))
    ).drop("run_first", "run_last")


def _source_doc_key(doc: Column) -> Column:
    return F.struct(F.col("source").cast("string").alias("source"), doc.alias("doc"))


def _weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]


def _allocate_source_targets(sources: DataFrame, word_budget: float) -> DataFrame:
    """Allocate ``word_budget`` by weight, limiting each source to its ``cap`` and redistributing the excess.

    This is water-filling: sources saturate in order of cap / weight. For each source, assuming that all earlier ones
    are saturated gives a fill level (words per unit of weight) for the rest. A wrong assumption underestimates the
    level, so the maximum is the correct one.
    """
    cap, weight = F.col("cap"), F.col("weight")
    running_totals = {"caps": running_sum(cap), "weights": running_sum(weight)}
    cumulative = with_running_aggregates(
        sources.filter(weight > 0),
        [],
        [cap / weight, "rank"],
        running_totals,
        {"all_weights": weight},
    )
    fill_level = (word_budget - (F.col("caps") - cap)) / (
        F.col("all_weights") - F.col("weights") + weight
    )
    return sources.withColumn(
        "target",
        F.least(cap, weight * (cumulative.agg(F.max(fill_level)).first()[0] or 0.0)),
    )


def _assign_blocks_to_shards(
    sources: DataFrame, block_words: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    # The quota of a source at its cap includes its final partial block, so that even a tiny source gets a seat.
    available_blocks = _div(F.col("cap") + block_words - 1, block_words)
    quota = F.when(F.col("target") >= F.col("cap"), available_blocks).otherwise(
        F.col("target") / block_words
    )
    active_sources = sources.filter(F.col("target") > 0).withColumn("claim", quota)
    n_sources, total_quota = active_sources.agg(
        F.count("*"), F.sum(F.col("claim").cast("decimal(28, 9)"))
    ).first()
    n_seats = round(total_quota or 0)

    # Rounding changes each source's allocation by at most half a seat, which bounds the seats any source can get.
    max_seats = F.least(
        available_blocks,
        F.floor(F.col("claim") * (1 + n_sources / max(n_seats, 1))) + 1,
    )
    max_first_block = F.greatest(_div(F.col("cap"), block_words) - max_seats, F.lit(0))
    active_sources = active_sources.withColumns(
        {
            "most": max_seats,
            "first_block": F.pmod(
                F.xxhash64(F.lit(seed), "source"), max_first_block + 1
            ),
        }
    )
    candidates = _explode_ranges(
        _split_into_ranges(active_sources, "most").repartition(
            get_shuffle_partitions(sources.sparkSession)
        ),
        "turn",
    )
    # Round the quotient so that floating-point error in a quota does not break a true tie.
    candidates = candidates.withColumn(
        "quotient", F.round(F.col("claim") / (2 * F.col("turn") + 1), 10)
    )
    ranked = with_running_aggregates(
        candidates,
        [],
        [F.desc("quotient"), "rank", "turn"],
        {"won": running_sum(F.lit(1))},
    )
    seat = F.col("won") - 1
    return ranked.filter(seat < n_seats).withColumns(
        {
            "seat": seat,
            "shard": _div(seat, blocks_per_shard),
            "block": F.col("first_block") + F.col("turn"),
        }
    )


def _join_blocks_to_documents(
    blocks: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    """Range-join blocks to the documents they overlap, using an equi-join on bins of ``block_words`` words."""

    def explode_bins(start: Column, end: Column, width: Column | int) -> Column:
        return F.explode(F.sequence(_div(start, width), _div(end - 1, width)))

    source_size = F.col("source_size")
    block_start = F.col("block") * block_words
    block_end = F.least(block_start + block_words, F.col("cap"))
    epoch_start = F.col("lap") * source_size
    block_ranges = blocks.withColumn(
        "lap", explode_bins(block_start, block_end, source_size)
    ).select(
        "shard",
        "seat",
        (
            F.col("source_end")
            - source_size
            + F.greatest(block_start - epoch_start, F.lit(0))
        ).alias("low"),
        (
            F.col("source_end")
            - source_size
            + F.least(block_end - epoch_start, source_size)
        ).alias("high"),
    )
    block_bins = block_ranges.withColumn(
        "cell", explode_bins(F.col("low"), F.col("high"), block_words)
    )
    doc_bins = doc_offsets.filter(F.col("size") > 0).withColumn(
        "cell", explode_bins(F.col("start"), F.col("end"), block_words)
    )
    start = F.greatest("low", "start")
    end = F.least("high", "end")
    # Force a sort-merge join: Spark estimates each side's size before the explode and might otherwise broadcast it.
    joined = block_bins.join(doc_bins.hint("merge"), "cell")
    overlaps = joined.filter(
        (start < end) & (_div(start, block_words) == F.col("cell"))
    )
    return overlaps.select(
        "shard",
        "seat",
        "source",
        "doc",
        (start - F.col("start")).alias("first_word"),
        (end - start).alias("n_words"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, sampling no word more than ``max_repeats`` times.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a list assigned round-robin to
    the sources in code point order. Each source gets its target to within about one block, and ties for a seat go to
    the source that sorts first. A source fills its seats with consecutive blocks from a seeded offset, so the repeat
    counts of its documents differ by at most one and at most two documents are truncated. The plan depends on the
    seed but not on partitioning.

    A null source is treated as its own source and sorts last. Texts that are null or have no words have size 0 and
    are never sampled. Duplicate rows all count towards the sizes, and their sampled words are split evenly between
    them, rounded down. Ids may be null.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or min(max_repeats, block_words, blocks_per_shard) < 1
    ):
        raise ValueError(
            "Weights and the share cannot be negative, and repeats, blocks and shards start at 1"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    row_sizes = docs.select(
        F.col("source").cast("string"), doc_key().alias("doc"), word_count.alias("size")
    )
    documents = materialise(
        row_sizes.groupBy("source", "doc", "size").agg(F.count("*").alias("n_rows")),
        "document-sizes",
    )

    source_order = F.col("source").asc_nulls_last()
    doc_words = F.col("size") * F.col("n_rows")
    seeded_order = [source_order, F.xxhash64(F.lit(seed), "doc"), "doc"]
    doc_offsets = with_running_aggregates(
        documents, [], seeded_order, {"end": running_sum(doc_words)}
    ).withColumn("start", F.col("end") - doc_words)

    source_sizes = documents.groupBy("source").agg(
        F.sum(doc_words).alias("source_size")
    )
    running_totals = {
        "rank": running_sum(F.lit(1)),
        "source_end": running_sum(F.col("source_size")),
    }
    allocation_cols = {
        "weight": _weight(weights),
        "cap": F.col("source_size") * max_repeats,
    }
    sources = materialise(
        with_running_aggregates(
            source_sizes, [], [source_order], running_totals
        ).withColumns(allocation_cols),
        "sources",
    )
    n_sources, n_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    word_budget = share * (n_words or 0)
    sources = _allocate_source_targets(sources, word_budget)

    block_words = max(
        1,
        min(
            block_words, int(word_budget) // (MIN_BLOCKS_PER_SOURCE * max(n_sources, 1))
        ),
    )
    blocks = _assign_blocks_to_shards(sources, block_words, blocks_per_shard, seed)
    doc_spans = _join_blocks_to_documents(blocks, doc_offsets, block_words)
    sampled_words = doc_spans.groupBy(_source_doc_key(F.col("doc")).alias("key")).agg(
        F.sum("n_words").alias("words")
    )
    sampled_per_row = _div(F.coalesce("words", F.lit(0)), F.col("n_rows")).alias(
        "taken"
    )
    return MixPlan(
        block_words,
        sources.select("source", "source_size", "weight", "target"),
        blocks.select("seat", "shard", "source", "block"),
        doc_spans,
        documents.join(
            sampled_words, _source_doc_key(F.col("doc")) == F.col("key"), "left"
        ).select(*documents.columns, sampled_per_row),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row as many times as the plan samples it, adding a one-based ``copy`` index.

    Texts are never truncated: partially sampled documents (at most two per source) are rounded to the nearest
    whole number of copies.
    """
    n_copies = _div(2 * F.col("taken") + F.col("size"), 2 * F.col("size")).alias("copy")
    copy_counts = plan.documents.filter(F.col("size") > 0).select(
        _source_doc_key(F.col("doc")).alias("doc"), n_copies
    )
    sampled_docs = join_annotations(
        docs, materialise(copy_counts, "copies"), key=lambda: _source_doc_key(doc_key())
    ).filter(F.col("copy") > 0)
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copy")))
    )
