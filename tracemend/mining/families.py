"""Cluster unmatched errors into families of near-duplicates, so one rule can cover each family."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.mining.components import connected_components
from tracemend.operators.diagnosis import filter_rule_misses, with_signature
from tracemend.operators.frames import with_pushdown_barrier
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.reports.measures import example_offset, request_count
from tracemend.rules import Rules
from tracemend.sources.folders import materialize


def aggregate_miss_signatures(requests: DataFrame, rules: Rules) -> DataFrame:
    """Return signature, requests and example_offset per signature for errors that match no rule."""
    misses = with_signature(filter_rule_misses(requests, rules))
    return misses.groupBy("signature").agg(request_count(), example_offset())


def with_node_id(signatures: DataFrame) -> DataFrame:
    """Add a surrogate key, ``node``, so per-word rows need not carry the full signature."""
    return materialize(signatures.withColumn("node", F.monotonically_increasing_id()))


def cluster_signatures(signatures: DataFrame, min_words: int = 5) -> DataFrame:
    """Return each signature with its family's minimum signature and total request count.

    Expects the output of ``aggregate_miss_signatures``. Two signatures of at least ``min_words``
    words share an edge if they differ in at most one word, and a family is a connected component.
    """
    nodes = with_node_id(signatures)
    components = connected_components(_links(nodes, min_words))
    members = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    families = members.groupBy("component").agg(
        F.min("signature").alias("family"), F.sum("requests").alias("family_requests")
    )
    clustered = lookup_join(
        members, families, "component", hot=find_hot_keys(components, "component")
    )
    return clustered.select("signature", "family", "family_requests")


def _links(nodes: DataFrame, min_words: int) -> DataFrame:
    """Build edges between near-duplicate signatures, at most one per signature and word.

    Near-duplicates are equal once one word is masked. Signatures with the same leave-one-out key
    are linked to one representative rather than pairwise. The key is the 128-bit XOR of the
    remaining (position, word) hashes, so masking a word costs the same for any signature length.
    """
    hash_cols = ["high", "low"]

    def word_hash(hash_col: str, word: Column, position: Column) -> Column:
        return F.xxhash64(F.lit(hash_col), position, word)

    def signature_hash(hash_col: str) -> Column:
        hashes = F.transform(
            "words", lambda word, position: word_hash(hash_col, word, position)
        )
        zero = F.lit(0).cast("bigint")
        return F.aggregate(hashes, zero, lambda acc, x: acc.bitwiseXOR(x)).alias(
            hash_col
        )

    def leave_one_out_hash(hash_col: str) -> Column:
        masked_word_hash = word_hash(hash_col, F.col("word"), F.col("place"))
        return F.col("line")[hash_col].bitwiseXOR(masked_word_hash).alias(hash_col)

    tokenized = nodes.withColumn("words", F.split("signature", " +"))
    eligible = tokenized.filter(F.size("words") >= min_words)
    keyed = (
        with_pushdown_barrier(
            eligible, "line", F.struct(*map(signature_hash, hash_cols))
        )
        .select("node", "line", F.posexplode("words").alias("place", "word"))
        .select(F.col("node").alias("source"), *map(leave_one_out_hash, hash_cols))
    )
    representatives = (
        keyed.groupBy(*hash_cols)
        .agg(F.min("source").alias("target"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    edges = lookup_join(
        keyed,
        representatives,
        *hash_cols,
        how="inner",
        hot=find_hot_keys(keyed, *hash_cols)
    )
    return edges.filter(F.col("source") != F.col("target"))
