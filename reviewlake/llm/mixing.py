"""Mix sources to target weights using only built-in functions.

Each source's words are concatenated and split into fixed-length blocks. The number of slots each
source fills is sampled for every output shard. A source's slots are numbered across all shards,
mapped to block indexes by a pseudorandom permutation, and joined to the blocks on that index. As a
result, no block repeats until every other block of its source has been used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reviewlake.llm.expressions import WORD_PATTERN, let, int_divide, text_or_empty
from reviewlake.llm.tables import (
    read_documents,
    settle,
    unpack_row,
    with_offsets,
    pack_row,
)
from reviewlake.operators.ranking import with_ordered_ids
from reviewlake.session import shuffle_partitions

# Weights keyed by source, or a sequence assigned round-robin to the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]

# Assign weights 5, 2, 1 round-robin and sample 150% of all words, with at most 2 epochs per source.
RECIPE = {"weights": (5, 2, 1), "scale": 1.5, "max_epochs": 2}

_PERMUTATION_STEPS = 16
_DRAWS_PER_ROW = 1 << 14
_ROWS_PER_SECTION = 1 << 12
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


@dataclass(frozen=True)
class Mix:
    """A sampling plan that assigns document word ranges to slots. Text is read only on demand.

    ``documents`` has each document's ``key``, ``size``, ``source_size`` and source's ``target``.
    ``pieces`` has one row per ``shard``, ``slot`` and document ``key``, with its offset in the
    block (``place``), its source's ``epoch``, and the ``start`` and ``length`` of its word range.
    """

    rows: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with each one's sampled word count, repeats included, as ``taken``."""
        word_counts = self.pieces.groupBy("key").agg(F.sum("length").alias("taken"))
        usage_df = self.documents.join(word_counts, "key", "left").fillna(0, ["taken"])
        return usage_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "key.source"
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``source``, ``doc_ids`` and ``texts`` by ``shard`` and ``slot``."""
        part = struct("place", col("key.doc_id"), col("excerpt"))
        by_slot = self._with_excerpts(self.pieces).groupBy(
            "shard", "slot", col("key.source")
        )
        return by_slot.agg(sort_array(collect_list(part)).alias("parts")).select(
            "shard",
            "slot",
            "source",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.excerpt").alias("texts"),
        )

    def excerpts(self) -> DataFrame:
        """Return the mix in the input schema, with one row per contiguous word range and epoch.

        A fully sampled document keeps its exact text and appears once per epoch.
        """
        doc_window = Window.partitionBy("key").orderBy("epoch", "start")
        skipped = col("start") + col("length") - F.sum("length").over(doc_window)
        merged_ranges = (
            self.pieces.withColumn("skipped", skipped)
            .groupBy("key", "size", "epoch", "skipped")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        )
        return unpack_row(self._with_excerpts(merged_ranges), text=col("excerpt"))

    def _with_excerpts(self, ranges: DataFrame) -> DataFrame:
        """Add the ``excerpt`` for each word range, splitting each document only once."""

        def is_full_document(part: Column) -> Column:
            return part["length"] == part["size"]

        def add_excerpt(words: Column, part: Column) -> Column:
            selected = F.slice(
                words, part["start"].cast("int") + 1, part["length"].cast("int")
            )
            excerpt = when(is_full_document(part), text).otherwise(
                concat_ws("", selected)
            )
            return part.withField("excerpt", excerpt)

        text = col("row.text")
        split_text = split(
            regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), _WORD_START_PATTERN
        )
        words = when(~forall("parts", is_full_document), split_text)
        by_doc = ranges.groupBy("key").agg(
            collect_list(struct(*ranges.columns)).alias("parts")
        )
        parts = let(
            words, lambda tokens: transform("parts", lambda p: add_excerpt(tokens, p))
        )
        return (
            self.rows.dropDuplicates(["key"])
            .join(by_doc, "key")
            .select("row", inline(parts))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``scale`` times the word count of ``docs``, allocated to sources by weight.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    to the others. Each source contributes exactly its rounded target, so the last block of an epoch
    or target may be partial. The same rows and ``seed`` produce the same mix on any cluster.

    A null source is treated like any other and sorts last. Sources without a weight contribute
    nothing. Null or blank text has no words and is never sampled. Rows are deduplicated on
    ``doc_id``, ``source`` and ``text``, and ids may be null. Empty input produces an empty mix.
    """
    key = struct(
        xxhash64(lit(seed), "doc_id", "text").alias("hash"), "doc_id", "source"
    )
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = settle(docs.select(key.alias("key"), size.alias("size")).distinct())
    sizes = sizes.withColumn("stream", struct(col("key.source").alias("source")))

    sources = _compute_source_targets(
        _assign_source_weights(sizes, weights), scale, max_epochs
    )
    offsets = with_offsets(
        sizes, ["stream"], _section(col("key.hash"), docs), ["key"], "size"
    )
    shard_counts = sample_shard_counts(sources, block_words, shard_blocks, seed)
    slots = _build_slots(shard_counts, sources, block_words, seed)
    return Mix(
        rows=docs.select(key.alias("key"), pack_row()),
        documents=sizes.join(sources, "stream").select(
            "key", "size", "source_size", "target"
        ),
        pieces=_join_slots_to_documents(slots, offsets, block_words),
    )


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    name = col("stream.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(name.eqNullSafe(s), float(weight)) for s, weight in weights.items()
        ]
        return settle(sources.withColumn("weight", coalesce(*weight_cases, lit(0.0))))
    ordered = with_ordered_ids(sources, [name.asc_nulls_last()], "id").withColumn(
        "one", lit(1)
    )
    ranked = with_offsets(
        ordered, [], int_divide(col("id"), _ROWS_PER_SECTION), ["id"], "one"
    )
    cyclic_weight = lit([float(weight) for weight in weights])[
        col("offset") % len(weights)
    ]
    return settle(ranked.withColumn("weight", cyclic_weight))


def _compute_source_targets(
    sources: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The rate of words per unit of weight is raised until the uncapped sources cover the remainder.
    """
    size = col("source_size")
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate >= size * max_epochs
        budget = F.sum(size) * scale - F.sum(
            when(is_capped, size * max_epochs).otherwise(0)
        )
        (new_rate,) = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()
        if new_rate is None or new_rate <= rate:
            target = least(weight * rate, size * max_epochs).alias("target")
            return settle(sources.select("stream", "source_size", target))
        rate = new_rate


def sample_shard_counts(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the ``count`` of slots that each source's ``stream`` fills in each ``shard``.

    The counts are multinomial, conditioned on every source getting exactly its quota of blocks.
    They are sampled by generating one hash per block, sorting by it and splitting into shards.
    """
    words = F.round("target").cast("long")
    size = greatest("source_size", lit(1))
    quota = int_divide(words, size) * ceil(size / block_words) + ceil(
        words % size / block_words
    )
    chunks = sources.filter(quota > 0).select(
        "stream",
        quota.alias("quota"),
        explode(sequence(lit(0), quota - 1, lit(_DRAWS_PER_ROW))).alias("first"),
    )
    draw_ids = sequence("first", least(col("first") + _DRAWS_PER_ROW, "quota") - 1)
    sort_key = explode(transform(draw_ids, lambda n: xxhash64(lit(seed), "stream", n)))
    draws = chunks.repartition(
        shuffle_partitions(sources.sparkSession), "stream", "first"
    ).select("stream", sort_key.alias("ticket"), lit(1).alias("one"))
    ranked = with_offsets(
        draws, [], _section(col("ticket"), sources), ["ticket"], "one"
    )
    shard = int_divide(col("offset"), shard_blocks).alias("shard")
    return settle(ranked.groupBy("stream", shard).count())


def _section(hash_col: Column, df: DataFrame) -> Column:
    """Return enough leading bits of a hash to give several sections per shuffle partition."""
    return shiftright(hash_col, 62 - shuffle_partitions(df.sparkSession).bit_length())


def _build_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a ``block``, an ``epoch`` and a word limit (``wanted``)."""
    section = int_divide(col("shard"), _ROWS_PER_SECTION)
    ranges = with_offsets(counts, ["stream"], section, ["shard"], "count").join(
        sources, "stream"
    )
    draw = explode(sequence("offset", col("offset") + col("count") - 1))
    draws = ranges.repartition("shard").withColumn("draw", draw)

    size = col("source_size")
    n_full = int_divide(size, block_words)
    n_blocks = int_divide(size + block_words - 1, block_words)
    epoch = int_divide(col("draw"), n_blocks)
    index = col("draw") % n_blocks
    permuted_index = permute_index(index, n_full, xxhash64(lit(seed), "stream", epoch))
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("draw", "stream", lit(seed))
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        when(index < n_full, permuted_index).otherwise(index).alias("block"),
        epoch.alias("epoch"),
        (F.round("target").cast("long") - epoch * size - index * block_words).alias(
            "wanted"
        ),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which works for any size and needs no
    lookup table.
    """

    def swap_or_not(position: Column, step_key: Column) -> Column:
        partner = pmod(pmod(step_key, size) - position, size)
        should_swap = xxhash64(step_key, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    steps = lit(list(range(_PERMUTATION_STEPS)))
    step_keys = let(key, lambda k: transform(steps, lambda step: xxhash64(k, step)))
    return aggregate(step_keys, index.cast("long"), swap_or_not)


def _join_slots_to_documents(
    slots: DataFrame, offsets: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot to the documents that overlap its block, on source and block index."""
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    block_ids = sequence(
        int_divide(doc_start, block_words), int_divide(doc_end - 1, block_words)
    )
    blocks = offsets.filter(col("size") > 0).withColumn("block", explode(block_ids))
    block_start = col("block") * block_words
    overlap_start = greatest(doc_start, block_start)
    overlap_end = least(doc_end, block_start + least("wanted", lit(block_words)))
    # Force a sort-merge join: slots are exploded from a small table, so Spark would underestimate
    # their size and broadcast them.
    return (
        blocks.join(slots.hint("merge"), ["stream", "block"])
        .filter(overlap_end > overlap_start)
        .select(
            "shard",
            "slot",
            (overlap_start - block_start).alias("place"),
            "key",
            "size",
            "epoch",
            (overlap_start - doc_start).alias("start"),
            (overlap_end - overlap_start).alias("length"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under ``RECIPE``, with its source's target."""
    return mix_sources(read_documents(spark, data_dir), **RECIPE).usage()
