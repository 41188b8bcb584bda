"""Mix sources by target weight into shuffled shards, using only DataFrame operations.

Each source's documents are hashed into small blocks. The source's target determines an exact block
quota: all blocks for each full epoch, plus a subset for the final partial epoch. A binary tree over
the shards splits these quotas with a multivariate hypergeometric draw at each node, so every shard
gets the same number of blocks, with the source distribution of a global shuffle. Each leaf holds a
range of draw indices per source, which index into a random permutation of that source's blocks. The
ranges are disjoint, so blocks are sampled without replacement. Planning uses only sizes. The full
rows are then joined to the plan by block, repartitioned by shard and shuffled within each shard.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.llm.documents import (
    doc_id,
    text_digest,
    with_exclusive_prefix_sums,
    word_count,
)
from tracemend.llm.hypergeometric import array_sum, multivariate_hypergeometric, uniform
from tracemend.operators.frames import compact_partitions
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.sources.folders import Steps, materialize

_SHARD_SIZE = 20_000_000
_BLOCKS_PER_RANGE = 4096
# Build a separate tree for each group of this many sources to bound the node size.
_SOURCES_PER_TREE = 64
_LEVELS_PER_SHUFFLE = 8
_BLOCK_KEYS = ("source_no", "block")


@dataclass(frozen=True)
class MixResult:
    """The sampled documents and per-source targets of a mix.

    ``draws`` has columns shard, epoch and the input ``row``, with one shuffled partition per shard.
    ``targets`` has columns source, source_size and target.
    """

    draws: DataFrame
    targets: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The sampled rows with the input schema. Writing them produces one file per shard."""
        return self.draws.select("row.*")


def weights_by_name(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Build an expression mapping source names to weights. A None key matches the null source."""
    weight = F.when(F.lit(False), default)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), value)
    return weight.otherwise(default)


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, in code point order with nulls last."""
    return F.get(F.lit(list(weights)), (F.col("source_no") % len(weights)).cast("int"))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 2,
    shards: int | None = None,
    seed: int = 0,
    size: Column | None = None,
    digest: Column | None = None,
    block_documents: int = 64,
) -> MixResult:
    """Sample whole documents by source weight, totalling ``share`` times the corpus size.

    ``weight`` is an expression over source, source_no and source_size, such as ``weights_by_name``
    or ``F.pow("source_size", 0.7)``. Each source is capped at ``max_epochs`` times its size, and the
    shortfall is redistributed to the others by weight. A source undershoots its target by less than
    one document, and the sample counts of its documents differ by at most one. The result is
    deterministic for a given seed.

    ``size`` defaults to the word count of the text and ``digest`` to its hash; pass both if there
    is no text column. A null source is treated as a separate source, and a source whose size or
    weight is 0 or null contributes no rows. Null or empty text has size 0, and text is never
    truncated. Rows with the same doc_id and digest are included or excluded together. All columns
    pass through unchanged, and empty input produces an empty mix.
    """
    size = word_count() if size is None else F.coalesce(size, F.lit(0)).cast("bigint")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.xxhash64(
            F.lit(seed), doc_id(), text_digest() if digest is None else digest
        ).alias("lot"),
        size.alias("size"),
    )
    with Steps() as steps:
        doc_sizes = steps.keep(keyed_docs.drop("row"))
        sources = materialize(
            _compute_source_targets(
                doc_sizes, weight, share, max_epochs, block_documents
            )
        )
        totals = sources.agg(F.sum("target"), F.sum("blocks")).first()
        total_target, num_blocks = (value or 0 for value in totals)
        hot_keys = find_hot_keys(
            doc_sizes, "origin", count=num_blocks * block_documents
        )
        if shards is None:
            cores = docs.sparkSession.sparkContext.defaultParallelism
            shards = max(4 * cores, math.ceil(total_target / _SHARD_SIZE))

        def with_block(df: DataFrame) -> DataFrame:
            joined = lookup_join(df, sources, "origin", how="inner", hot=hot_keys)
            return joined.withColumn("block", F.pmod("lot", "blocks"))

        sampled_blocks = steps.keep(
            compact_partitions(_sample_blocks(with_block(doc_sizes), seed), num_blocks)
        )
        plan = materialize(
            compact_partitions(_assign_shards(sampled_blocks, shards, seed), num_blocks)
        )
    draws = _select_documents(with_block(keyed_docs.drop("size")), plan, shards)
    return MixResult(draws, sources.select("source", "source_size", "target"))


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    share: float,
    max_epochs: int,
    block_documents: int,
) -> DataFrame:
    """Return one row per source with its target size, computed by weighted water-filling.

    Sources are ordered by when they reach their cap. Each yields a candidate water level, assuming
    that only the preceding sources are capped. Candidates increase while that assumption holds and
    decrease afterwards, so the maximum is the true level.
    """
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / block_documents).alias("blocks"),
    )
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    weighted = (
        sources.withColumn("source", F.col("origin.source"))
        .withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    cap = F.col("source_size") * float(max_epochs)
    fill_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_no"
    )
    global_window = Window.partitionBy()
    remaining_size = share * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(fill_window) - cap
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(fill_window)
        + F.col("weight")
    )
    candidate_level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_size, remaining_weight)
    )
    level = F.coalesce(F.max("proposal").over(global_window), F.lit(0.0))
    return (
        weighted.withColumn("proposal", candidate_level)
        .withColumn("target", F.least(cap, level * F.col("weight")))
        .drop("proposal", "weight")
    )


def _sample_blocks(docs: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch, with a random sort key within its source.

    If the final epoch ends partway through a block, ``picks`` lists the hashes (``lot``) of the
    documents selected from that block.
    """
    target_sql = "cast(round(target) as bigint)"
    docs = docs.filter(F.col("source_size") > 0).withColumns(
        {
            "epochs": F.expr(f"{target_sql} div nullif(source_size, 0)"),
            "rest": F.expr(f"try_mod({target_sql}, source_size)"),
        }
    )
    blocks = (
        docs.groupBy(*_BLOCK_KEYS, "blocks", "epochs", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("stretch", F.expr(f"block div {_BLOCKS_PER_RANGE}"))
    )
    blocks = with_exclusive_prefix_sums(
        blocks, {"before": F.col("size")}, ["source_no"], ["stretch"], ["block"]
    ).withColumn("room", F.col("rest") - F.col("before"))
    partial_blocks = blocks.filter(
        (F.col("room") > 0) & (F.col("room") < F.col("size"))
    )
    selections = _fill_partial_blocks(
        docs.join(partial_blocks.select(*_BLOCK_KEYS, "room"), list(_BLOCK_KEYS))
    )
    num_draws = (F.col("epochs") + (F.col("room") > 0).cast("int")).cast("int")
    sort_key = F.xxhash64(F.lit(seed), *_BLOCK_KEYS, "epoch")
    return (
        blocks.join(selections, list(_BLOCK_KEYS), "left")
        .withColumn(
            "epoch",
            F.explode(F.when(num_draws > 0, F.sequence(F.lit(0), num_draws - 1))),
        )
        .select(
            *_BLOCK_KEYS,
            "epoch",
            F.when(F.col("epoch") == F.col("epochs"), F.col("picks")).alias("picks"),
            F.pmod(sort_key, F.ceil(F.col("blocks") / _BLOCKS_PER_RANGE)).alias(
                "stretch"
            ),
            sort_key.alias("order"),
        )
    )


def _fill_partial_blocks(docs: DataFrame) -> DataFrame:
    """Greedily select documents, largest first, to fit each block's budget; return their hashes."""

    def make_accumulator(remaining: Column, selected: Column) -> Column:
        return F.struct(remaining.alias("room"), selected.alias("picks"))

    def add_if_fits(acc: Column, item: Column) -> Column:
        updated = make_accumulator(
            acc.room - item["size"], F.array_append(acc.picks, item.lot)
        )
        return F.when(item["size"] <= acc.room, updated).otherwise(acc)

    sizes_by_hash = docs.groupBy(*_BLOCK_KEYS, "room", "lot").agg(
        F.sum("size").alias("size")
    )
    items = F.sort_array(F.collect_list(F.struct("size", "lot")), asc=False)
    filled = F.aggregate(
        items,
        make_accumulator(F.col("room"), F.array().cast("array<bigint>")),
        add_if_fits,
    )
    return (
        sizes_by_hash.groupBy(*_BLOCK_KEYS, "room")
        .agg(filled.picks.alias("picks"))
        .drop("room")
    )


def _assign_shards(sampled_blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return one row per block, where ``turns`` lists the epoch, shard and picks of each draw."""
    quotas = sampled_blocks.groupBy("source_no").agg(F.count("*").alias("quota"))
    last_draw = F.col("first") + F.col("quota") - 1
    draws = split_quotas(quotas, shards, seed).select(
        "shard", "source_no", F.explode(F.sequence("first", last_draw)).alias("draw")
    )
    permuted = with_exclusive_prefix_sums(
        sampled_blocks,
        {"draw": F.lit(1)},
        ["source_no"],
        ["stretch"],
        ["order", "block", "epoch"],
    )
    assignments = F.sort_array(
        F.collect_list(F.struct("epoch", "shard", "picks"))
    ).alias("turns")
    return (
        permuted.join(draws, ["source_no", "draw"])
        .groupBy(*_BLOCK_KEYS)
        .agg(assignments)
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split source quotas across shards, returning shard, source_no, first (draw index) and quota."""
    allocation = F.struct("source_no", F.lit(0).cast("bigint").alias("first"), "quota")
    nodes = (
        quotas.groupBy(F.expr(f"source_no div {_SOURCES_PER_TREE}").alias("tree"))
        .agg(F.sort_array(F.collect_list(allocation)).alias("shares"))
        .withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(1 << _LEVELS_PER_SHUFFLE, "tree", "shard")
    return nodes.select("shard", F.inline("shares"))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its children. A node spans ``width`` shards starting at ``shard``."""
    node_seed = F.xxhash64(F.lit(seed), "tree", "shard", "width")
    left_width = F.shiftright("width", 1)
    quotas = F.col("shares.quota")
    num_draws = F.floor(
        array_sum(quotas) * (left_width / F.col("width")) + uniform(node_seed)
    )

    def make_child(shard: Column, width: Column, allocate) -> Column:
        shares = F.filter(
            F.zip_with("shares", "to_left", allocate), lambda share: share.quota > 0
        )
        return F.struct(
            shares.alias("shares"), shard.alias("shard"), width.alias("width")
        )

    def allocate_left(share: Column, left_quota: Column) -> Column:
        return share.withField("quota", left_quota)

    def allocate_right(share: Column, left_quota: Column) -> Column:
        return share.withField("first", share.first + left_quota).withField(
            "quota", share.quota - left_quota
        )

    left = make_child(F.col("shard"), left_width, allocate_left)
    right = make_child(
        F.col("shard") + left_width, F.col("width") - left_width, allocate_right
    )
    return (
        nodes.withColumn(
            "to_left", multivariate_hypergeometric(quotas, num_draws, node_seed)
        )
        .select("tree", F.inline(F.array(left, right)))
        .filter(F.size("shares") > 0)
    )


def _select_documents(docs: DataFrame, plan: DataFrame, shards: int) -> DataFrame:
    return (
        docs.join(plan, list(_BLOCK_KEYS))
        .select("row", "lot", F.inline("turns"))
        .filter(F.isnull("picks") | F.array_contains("picks", F.col("lot")))
        .drop("picks")
        .repartitionById(shards, "shard")
        .sortWithinPartitions(F.xxhash64("lot", "epoch"))
        .select("shard", "epoch", "row")
    )
