"""Match new error signatures to similar ones that staff have already labelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.text import word_set
from tracemend.mining.families import with_node_id
from tracemend.operators.correlation import distinct_request_ids
from tracemend.operators.diagnosis import with_signature
from tracemend.operators.neighbours import with_neighbours
from tracemend.operators.skew import find_hot_keys, lookup_join, get_shuffle_partitions
from tracemend.sources.folders import materialize

# Classes of known signatures up to this size are searched exhaustively.
_MAX_SMALL_CLASS_SIZE = 8
_CLASS_KEYS = ["word", "other_kept", "other_size"]
_NUM_TREES = 48
_TREE_DEPTH = 8


def get_triaged_signatures(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each signature with a ``known`` flag, true if staff labelled any of its requests."""
    labelled = distinct_request_ids(labels).withColumn("labelled", F.lit(True))
    signatures = with_signature(requests).select("request_id", "signature")
    return (
        lookup_join(
            signatures,
            labelled,
            "request_id",
            hot=find_hot_keys(requests, "request_id"),
        )
        .groupBy("signature")
        .agg((F.count("labelled") > 0).alias("known"))
    )


def find_similar_known_signatures(
    signatures: DataFrame, min_similarity: float = 0.6, tolerance: float = 0.09
) -> DataFrame:
    """Find an approximate nearest known neighbour for each new signature.

    Takes the output of ``get_triaged_signatures`` and returns signature, neighbour and similarity,
    the exact Jaccard similarity of their word sets. Nearly every new signature with a known match
    of at least ``min_similarity`` gets a neighbour within ``tolerance`` of its best match.

    Messages from one template are all similar, so enumerating similar pairs would be quadratic.
    They differ in their rarest words, so dropping those finds a baseline match with an equi-join.
    A prefix filter then selects the classes of known signatures that could improve on it. Small
    classes are searched exhaustively. Large ones use a MinHash LSH forest, which may miss a
    neighbour but keeps the number of comparisons linear in the number of signatures.
    """
    nodes = with_node_id(signatures)
    word_lists = materialize(_sort_words_by_frequency(nodes))
    suffixes = _explode_suffixes(word_lists, min_similarity)
    new_suffixes = suffixes.filter(~F.col("known")).select(
        "node", "word", "tail", "kept", "size"
    )
    known_suffixes = materialize(_shortest_per_suffix(suffixes.filter("known")))
    baselines = materialize(_find_same_suffix_neighbours(new_suffixes, known_suffixes))
    classes = materialize(
        _find_candidate_classes(
            new_suffixes, known_suffixes, baselines, min_similarity, tolerance
        )
    )
    is_small = F.col("count") <= _MAX_SMALL_CLASS_SIZE
    members = lookup_join(
        classes.filter(is_small), known_suffixes, *_CLASS_KEYS, how="inner"
    )
    candidates = members.select("node", "other").union(
        _find_lsh_forest_candidates(
            word_lists, known_suffixes, classes.filter(~is_small)
        )
    )
    best_matches = _most_similar(
        candidates.unionByName(baselines.drop("assured")).distinct(), word_lists
    )
    matches = best_matches.filter(F.col("similarity") >= min_similarity)
    signature_lookup = nodes.select("node", "signature")
    return (
        lookup_join(matches, signature_lookup.toDF("other", "neighbour"), "other")
        .join(signature_lookup, "node")
        .select("signature", "neighbour", "similarity")
    )


def _sort_words_by_frequency(nodes: DataFrame) -> DataFrame:
    """Return node, known and words, sorting words by ascending frequency in known signatures."""
    words = nodes.select(
        "node", "known", F.explode(word_set("signature")).alias("word")
    )
    word_counts = words.filter("known").groupBy("word").count()
    return (
        lookup_join(words, word_counts, "word", hot=find_hot_keys(words, "word"))
        .groupBy("node", "known")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
    )


def _explode_suffixes(word_lists: DataFrame, min_similarity: float) -> DataFrame:
    """Explode each word list into the suffixes that are long enough to reach ``min_similarity``.

    ``word`` is the suffix's first (rarest) word, ``kept`` its length and ``tail`` its hash.
    """
    length = F.col("size") - F.col("place")
    return (
        word_lists.withColumn("size", F.size("words"))
        .select("*", F.posexplode("words").alias("place", "word"))
        .filter(length / F.col("size") >= min_similarity)
        .withColumns(
            {
                "kept": length,
                "tail": F.xxhash64(F.slice("words", F.col("place") + 1, length)),
            }
        )
    )


def _shortest_per_suffix(known_suffixes: DataFrame) -> DataFrame:
    """Deduplicate known nodes by suffix, keeping the one with the fewest words.

    That node is the best match for any signature that shares none of the dropped words.
    """
    shortest = F.min(
        F.struct(F.col("size").alias("other_size"), F.col("node").alias("other"))
    )
    return (
        known_suffixes.groupBy("tail", "word", F.col("kept").alias("other_kept"))
        .agg(shortest.alias("shortest"))
        .select("tail", "word", "other_kept", "shortest.*")
    )


def _find_same_suffix_neighbours(
    new_suffixes: DataFrame, known_suffixes: DataFrame
) -> DataFrame:
    """Return each new node's best same-suffix known node and a lower bound on their similarity."""
    best_match = F.max(
        F.struct(_jaccard_similarity(F.col("kept")).alias("assured"), "other")
    )
    hot_keys = find_hot_keys(new_suffixes, "tail")
    return (
        lookup_join(
            new_suffixes, known_suffixes.drop("word"), "tail", how="inner", hot=hot_keys
        )
        .groupBy("node")
        .agg(best_match.alias("guess"))
        .select("node", "guess.*")
    )


def _find_candidate_classes(
    new_suffixes: DataFrame,
    known_suffixes: DataFrame,
    baselines: DataFrame,
    min_similarity: float,
    tolerance: float,
) -> DataFrame:
    """Return the known suffix classes, with counts, that could improve each new node's baseline.

    The overlap of two signatures is at most the length of the shorter suffix starting at their
    rarest shared word. The baseline already covers identical suffixes, so the bound is one lower
    for suffixes of equal length. It is the same for every suffix in a class, so whole classes can
    be pruned without comparing their members.
    """
    lower_bound = F.col("assured")
    threshold = F.when(
        lower_bound >= min_similarity, lower_bound + tolerance
    ).otherwise(min_similarity)
    eligible = new_suffixes.join(baselines.drop("other"), "node", "left").filter(
        F.col("kept") / F.col("size") >= threshold
    )
    classes = known_suffixes.groupBy(*_CLASS_KEYS).count()
    max_overlap = F.least("kept", "other_kept") - (
        F.col("kept") == F.col("other_kept")
    ).cast("int")
    candidates = lookup_join(
        eligible, classes, "word", how="inner", hot=find_hot_keys(new_suffixes, "word")
    )
    return candidates.filter(_jaccard_similarity(max_overlap) >= threshold).select(
        "node", *_CLASS_KEYS, "count"
    )


def _find_lsh_forest_candidates(
    word_lists: DataFrame, known_suffixes: DataFrame, large_classes: DataFrame
) -> DataFrame:
    """Return up to two (node, other) candidates per tree for each new node in ``large_classes``.

    Each tree uses its own hash function and orders signatures by their sorted word hashes. The
    more words two signatures share, the longer their common prefix tends to be, and the known
    signature with the longest common prefix is the nearest one before or after the new signature.
    """
    candidates = known_suffixes.join(
        large_classes.select(*_CLASS_KEYS).distinct(), _CLASS_KEYS, "left_semi"
    )
    nodes_to_index = word_lists.join(
        large_classes.select("node").union(candidates.select("other")), "node", "semi"
    )
    hashes = F.sort_array(F.transform("words", lambda word: F.hash("tree", word)))
    path_cols = {
        f"turn_{n}": F.coalesce(F.get("hashes", n), F.lit(0))
        for n in range(_TREE_DEPTH)
    }
    root_col, *branch_cols = path_cols
    leaves = materialize(
        nodes_to_index.repartition(get_shuffle_partitions(nodes_to_index), "node")
        .withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(_NUM_TREES))))
        .withColumn("hashes", hashes)
        .withColumns(path_cols)
        .drop("words", "hashes")
    )
    known_node = F.when(F.col("known"), F.col("node"))
    return (
        with_neighbours(leaves, ["tree", root_col], [*branch_cols, "node"], known_node)
        .filter(~F.col("known"))
        .select(
            "node",
            F.explode(F.array_compact(F.array("previous", "next"))).alias("other"),
        )
    )


def _most_similar(pairs: DataFrame, word_lists: DataFrame) -> DataFrame:
    with_sizes = word_lists.select("node", "words", F.size("words").alias("size"))
    similarity = _jaccard_similarity(F.size(F.array_intersect("words", "other_words")))
    return (
        lookup_join(
            pairs, with_sizes.toDF("other", "other_words", "other_size"), "other"
        )
        .join(with_sizes, "node")
        .select(
            "node", F.struct(similarity.alias("similarity"), "other").alias("match")
        )
        .groupBy("node")
        .agg(F.max("match").alias("match"))
        .select("node", "match.*")
    )


def _jaccard_similarity(shared: Column) -> Column:
    return shared / (F.col("size") + F.col("other_size") - shared)
