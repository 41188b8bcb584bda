"""Exact Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Count shingle frequencies across the corpus. Documents with too many unique shingles cannot
   match, which prunes most of them. Remaining documents with identical sets become one node.
2. Index each node by its ``prefix_signatures`` and compare only nodes that share a signature.
3. When computing connected components, skip pairs that are already connected. Nodes are first
   verified against a hub per signature, which connects a large cluster with one comparison per
   member. Only cross-component pairs then remain to be verified. No candidate is ever dropped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemend.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    find,
    records,
    release_free_memory,
)
from tracemend.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tracemend.llm.documents import filter_kept_documents, dedup_priority
from tracemend.llm.prefix_signatures import PrefixScheme
from tracemend.llm.words import Words, window_hashes, window_starts
from tracemend.mining.components import connected_components
from tracemend.operators.frames import (
    compact_partitions,
    create_local_dataframe,
    with_pushdown_barrier,
)
from tracemend.operators.skew import HotKeys, find_hot_keys, lookup_join
from tracemend.sources.folders import Steps, materialize

_PROFILE_SCHEMA = (
    "doc_id bigint, digest bigint, size bigint, "
    "set_hash binary, tokens array<bigint>, levels binary"
)
_POSTING_SCHEMA = "signature bigint, node bigint, size bigint, room bigint"
_EDGE_SCHEMA = "source bigint, target bigint, similarity double"

_DOC_FREQUENCY_DTYPE = np.dtype([("key", "u8"), ("documents", "u2")])
_LEVEL_DTYPE = np.dtype([("key", "u8"), ("level", "u1")])
# Shingles are counted by 48 bits of their hash. Collisions inflate frequencies, which only affects
# performance: any token ordering is valid as long as all sets use the same one.
_FREQUENCY_KEY_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)

_HUBS_PER_NODE = 2
_CHEAP_PAIRS_PER_POSTING = 4
_POSTINGS_PER_SALT = 256


class SimilarPairs(NamedTuple):
    """Join result. Documents with identical sets form a class, identified by its lowest doc_id.

    ``members`` has doc_id, n_shingles and class_id for each document, and ``links`` has class_id,
    other_class_id and similarity for each pair of similar classes, with the lower id first.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    rare_documents: int = 32,
    arity: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents connected by a shingle Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles of the full text are
    compared by 64-bit hash. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null or blank text has no shingles and matches nothing, not even a duplicate of its own row.
    All other duplicate rows match.

    Returns doc_id, n_shingles, component_id (the lowest id in the component, or null if it has
    none), component_size, kept (whether this is the component's first document) and the text
    digest for each row. Other columns are ignored, and empty input gives an empty result.
    """
    scheme = PrefixScheme(_to_fraction(threshold), rare_documents, arity)
    with Steps() as steps:
        profiles, sets = _shingle_sets(
            DocumentBlocks(docs, block_bytes), shingle_words, scheme, steps
        )
        return _label_documents(
            profiles,
            _with_component_stats(sets, _PairMatcher(sets, scheme, steps).connect()),
        )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> SimilarPairs:
    """Return every ``find_near_duplicates`` match between distinct sets, with exact similarity.

    Exact duplicates are not expanded into pairs. A cluster of distinct but similar texts still has
    quadratically many pairs, so prefer ``find_near_duplicates`` when only clusters are needed.
    """
    scheme = PrefixScheme(_to_fraction(threshold))
    with Steps() as steps:
        profiles, sets = _shingle_sets(
            DocumentBlocks(docs), shingle_words, scheme, steps
        )
        members = _label_documents(profiles, sets)
        joined = edges = _PairMatcher(sets, scheme, steps).all_links()
        for side in ("source", "target"):
            classes = sets.select("node", "keeper.doc_id").toDF(side, f"{side}_id")
            joined = lookup_join(joined, classes, side, hot=find_hot_keys(edges, side))
        ids = F.array_sort(F.array("source_id", "target_id"))
        lower_id = ids[0].alias("class_id")
        higher_id = ids[1].alias("other_class_id")
        class_pairs = joined.select(lower_id, higher_id, "similarity")
        return SimilarPairs(
            members.select(
                "doc_id", "n_shingles", F.col("component_id").alias("class_id")
            ),
            materialize(class_pairs),
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the first document of each ``find_near_duplicates`` cluster, with columns unchanged.

    Rows with the same doc_id and text are deduplicated even if they contain no words.
    """
    return filter_kept_documents(
        docs, find_near_duplicates(docs, threshold, shingle_words)
    )


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10_000)


def _shingle_sets(
    blocks: DocumentBlocks, length: int, scheme: PrefixScheme, steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_build_profiles`` rows and a numbered node for each distinct candidate set.

    Each set includes its document count and its first document (``keeper``).
    """
    doc_frequencies = blocks.ask(
        partial(_count_doc_frequencies, length), _DOC_FREQUENCY_DTYPE, blocks.count
    )
    levels = doc_frequencies.answer(_frequency_levels, _LEVEL_DTYPE)
    profiles = steps.keep(
        blocks.visit(partial(_build_profiles, length, scheme), _PROFILE_SCHEMA, levels)
    )
    set_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("size", "tokens", "levels")
    )
    sets = steps.keep(
        profiles.filter(F.isnotnull("set_hash"))
        .groupBy("set_hash")
        .agg(
            F.min(dedup_priority()).alias("keeper"),
            F.count("*").alias("documents"),
            *set_aggs,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return profiles, sets


class _PairMatcher:
    """Builds an inverted index of ``sets`` by signature and verifies the candidate pairs."""

    def __init__(self, sets: DataFrame, scheme: PrefixScheme, steps: Steps):
        self._sets = sets
        self._scheme = scheme
        self._steps = steps
        self._links = create_local_dataframe(sets.sparkSession, [], _EDGE_SCHEMA)
        self._parts = create_local_dataframe(
            sets.sparkSession, [], "node bigint, component bigint"
        )
        nodes = sets.select("node", "size", "tokens", "levels")
        self._postings = steps.keep(
            nodes.mapInArrow(partial(_build_postings, scheme), _POSTING_SCHEMA)
        )
        self._size = self._postings.count()
        self._hot = find_hot_keys(self._postings, "signature", count=self._size)

    def all_links(self) -> DataFrame:
        """Return source, target and similarity for every pair of similar nodes."""
        self._narrow(attempt=0)
        return self._similar(_cross_component_pairs(self._postings))

    def connect(self) -> DataFrame:
        """Return node and component for every node with at least one edge."""
        previous_pair_count = float("inf")
        for attempt in count():
            if not (pair_count := self._narrow(attempt)):
                break
            is_cheap = pair_count <= _CHEAP_PAIRS_PER_POSTING * self._size
            if attempt > 0 and (is_cheap or pair_count > 0.8 * previous_pair_count):
                self._verify(_cross_component_pairs(self._postings))
                break
            self._verify(_pairs_with_hubs(self._postings))
            previous_pair_count = pair_count
        return self._parts

    def _narrow(self, attempt: int) -> float:
        """Prune resolved postings and estimate the number of remaining candidate pairs."""
        remaining = _active_postings(
            _with_component(self._postings, self._parts), self._hot, attempt
        )
        previous, self._postings = self._postings, self._steps.keep(
            compact_partitions(remaining, self._size)
        )
        self._steps.release(previous)
        pair_count = F.sum(F.col("outsiders").cast("double"))
        self._size, estimate = self._postings.agg(F.count("*"), pair_count).first()
        return estimate or 0

    def _verify(self, pairs: DataFrame) -> None:
        """Verify candidate pairs and merge the components of those that match."""
        if not (edges := self._similar(pairs)).isEmpty():
            self._links = self._links.union(edges)
            self._parts = connected_components(self._links)

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        joined = pairs = self._steps.keep(compact_partitions(pairs, self._size))
        pair_count = pairs.count()
        for side in ("source", "target"):
            side_sets = self._sets.select("node", "size", "tokens").toDF(
                side, f"{side}_size", f"{side}_set"
            )
            joined = lookup_join(
                joined,
                side_sets,
                side,
                how="inner",
                hot=find_hot_keys(pairs, side, count=pair_count),
            )
        intersection_size = F.size(F.array_intersect("source_set", "target_set")).cast(
            "bigint"
        )
        overlap = F.col("overlap")
        union_size = F.col("source_size") + F.col("target_size") - overlap
        edges = (
            with_pushdown_barrier(joined, "overlap", intersection_size)
            .filter(self._scheme.similar(overlap, union_size))
            .select("source", "target", (overlap / union_size).alias("similarity"))
        )
        return self._steps.keep(compact_partitions(edges, pair_count))


def _active_postings(
    postings: DataFrame, hot_keys: HotKeys | None, attempt: int
) -> DataFrame:
    """Return postings that could match a node in another component, with per-signature statistics.

    On the first attempt, a signature's hub is its most central node: the one with the highest
    ``room / size``. Later hubs are chosen at random among nodes that could match a set of their
    own size.
    """
    postings = postings.select("signature", "node", "part", "size", "room")
    size_ratio = F.col("room") / F.col("size")
    hub_priority = F.struct(
        (size_ratio if attempt == 0 else F.least(size_ratio, F.lit(1.0))).alias(
            "spare"
        ),
        F.xxhash64(F.lit(attempt), "node").alias("luck"),
        "node",
    )
    component_stats = postings.groupBy("signature", "part").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.max(hub_priority).alias("hub"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "part"))["part"].alias("main_part"),
        F.min("least_size").alias("least_size"),
        F.max("most_room").alias("most_room"),
        F.max(F.col("hub").withField("part", F.col("part"))).alias("hub"),
    )
    return (
        lookup_join(
            postings,
            signature_stats.filter(F.col("outsiders") > 0),
            "signature",
            how="inner",
            hot=hot_keys,
        )
        .filter(
            (F.col("room") >= F.col("least_size"))
            & (F.col("size") <= F.col("most_room"))
        )
        .withColumn("hub", F.col("hub").dropFields("spare", "luck"))
        .drop("least_size", "most_room")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's current component as ``part``. An isolated node is its own component."""
    joined = lookup_join(df, components, "node")
    return joined.withColumn("part", F.coalesce("component", "node")).drop("component")


def _pairs_with_hubs(postings: DataFrame) -> DataFrame:
    """Pair each node with the hubs in other components that share the most signatures with it."""
    cross_component = postings.filter(F.col("part") != F.col("hub.part"))
    candidates = (
        cross_component.select("node", "hub.node")
        .toDF("source", "target")
        .repartition("source")
    )
    signature_counts = candidates.groupBy("source", "target").count()
    rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("count"), "target")
    )
    top_hubs = signature_counts.withColumn("place", rank).filter(
        F.col("place") <= _HUBS_PER_NODE
    )
    return top_hubs.select("source", "target")


def _cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return all cross-component pairs that share a signature and pass the size filter.

    Every pair has a node outside the signature's largest component. Long posting lists are salted
    and these few nodes are replicated to every salt, so no task receives the whole list and the
    largest component is never joined with itself.
    """
    num_salts = F.ceil(F.col("members") / _POSTINGS_PER_SALT)
    is_outside = F.col("part") != F.col("main_part")
    replicated = postings.filter(is_outside).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = postings.select(
        "signature",
        F.pmod(F.xxhash64("node"), num_salts).alias("lane"),
        F.struct("node", "part", "size", "room", is_outside.alias("outside")).alias(
            "other"
        ),
    )
    other = F.col("other")
    return (
        replicated.join(salted, ["signature", "lane"])
        .filter(
            (F.col("part") != other.part)
            & (~other.outside | (F.col("node") < other.node))
        )
        .filter((F.col("size") <= other.room) & (other["size"] <= F.col("room")))
        .select(F.greatest("node", other.node), F.least("node", other.node))
        .toDF("source", "target")
        .distinct()
    )


def _with_component_stats(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Attach the component's first document (``keeper``) and document count to each set."""
    members = _with_component(sets, components)
    component_stats = members.groupBy("part").agg(
        F.min("keeper").alias("keeper"), F.sum("documents").alias("documents")
    )
    hot_keys = find_hot_keys(components, "component", count=components.count())
    return lookup_join(
        members.select("set_hash", "part"), component_stats, "part", hot=hot_keys
    )


def _label_documents(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Label each document with its set's ``keeper``. Non-candidates form singleton components."""
    docs = profiles.select("doc_id", "digest", "size", "set_hash")
    candidates = docs.filter(F.isnotnull("set_hash"))
    groups = sets.select("set_hash", "keeper", "documents")
    grouped = lookup_join(
        candidates, groups, "set_hash", hot=find_hot_keys(candidates, "set_hash")
    )
    singletons = docs.filter(F.isnull("set_hash")).withColumns(
        {"keeper": dedup_priority(), "documents": F.lit(1).cast("bigint")}
    )
    return materialize(
        singletons.unionByName(grouped).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("keeper.doc_id").alias("component_id"),
            F.col("documents").alias("component_size"),
            (F.col("keeper") == dedup_priority()).alias("kept"),
            "digest",
        )
    )


def _shingles(length: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted unique shingle hashes and sorted (document, shingle) index pairs."""
    words = Words(pc.ascii_lower(docs["text"]))
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(length - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    starts, doc_indices = window_starts(
        lengths_to_offsets(word_counts + padding), length
    )
    tokens, codes = np.unique(
        window_hashes(padded, length)[starts], return_inverse=True
    )
    doc_indices, codes, _ = count_pairs(doc_indices, codes)
    return tokens, doc_indices, codes


def _count_doc_frequencies(length: int, docs: pa.Table) -> np.ndarray:
    tokens, _, codes = _shingles(length, docs)
    doc_counts = np.minimum(
        np.bincount(codes), np.iinfo(_DOC_FREQUENCY_DTYPE["documents"]).max
    )
    return records(_DOC_FREQUENCY_DTYPE, tokens & _FREQUENCY_KEY_MASK, doc_counts)


def _frequency_levels(uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of shingles in multiple documents, and their ceil(log2(document frequency))."""
    group_ids = np.unique(uses["key"], return_inverse=True)[1]
    doc_counts = np.bincount(group_ids, uses["documents"])[group_ids]
    is_shared = doc_counts > 1
    return is_shared, records(
        _LEVEL_DTYPE, uses["key"][is_shared], np.ceil(np.log2(doc_counts[is_shared]))
    )


def _build_profiles(
    length: int, scheme: PrefixScheme, docs: pa.Table, replies: np.ndarray
) -> pa.Table:
    """Compute each document's shingle set size and, for match candidates, the set hash.

    Shared tokens are stored only on the first row of each distinct set in the block.
    """
    tokens, doc_indices, codes = _shingles(length, docs)
    levels = np.zeros(len(tokens), np.uint8)
    is_shared, positions = find(replies["key"], tokens & _FREQUENCY_KEY_MASK)
    levels[is_shared] = replies["level"][positions]
    sizes = np.bincount(doc_indices, minlength=len(docs))
    shared_sizes = np.bincount(doc_indices[is_shared[codes]], minlength=len(docs))
    offsets, seen = lengths_to_offsets(sizes), set()
    set_hashes, shared_tokens, shared_levels = ([None] * len(docs) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & scheme.similar(shared_sizes, sizes)):
        doc_codes = codes[offsets[row] : offsets[row + 1]]
        set_hashes[row] = xxhash.xxh3_128_digest(tokens[doc_codes])
        if set_hashes[row] not in seen:
            seen.add(set_hashes[row])
            shared_codes = doc_codes[is_shared[doc_codes]]
            shared_tokens[row] = tokens[shared_codes].view(np.int64)
            shared_levels[row] = levels[shared_codes].tobytes()
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "digest": docs["digest"],
            "size": sizes,
            "set_hash": pa.array(set_hashes, pa.binary()),
            "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
            "levels": pa.array(shared_levels, pa.binary()),
        }
    )


def _build_postings(
    scheme: PrefixScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = (
            scalar.values.to_numpy().view(np.uint64) for scalar in batch["tokens"]
        )
        levels = (np.frombuffer(scalar.as_py(), np.uint8) for scalar in batch["levels"])
        signatures, size_limits = zip(
            *map(scheme.signatures, tokens, levels, batch["size"].to_pylist())
        )
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, size_limits)))
        yield pa.record_batch(
            {
                "signature": np.concatenate(signatures).view(np.int64),
                "node": batch["node"].take(row_indices),
                "size": batch["size"].take(row_indices),
                "room": np.concatenate(size_limits),
            }
        )
    release_free_memory()
