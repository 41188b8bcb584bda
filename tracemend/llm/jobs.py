"""Predefined jobs for a corpus directory with ``documents``, ``pages`` and ``embeddings`` tables.

Each job takes ``(spark, corpus)``, applies one operator to a whole table, and returns a compact
report with one row per document. Texts and token ids are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.llm.documents import doc_id, collapse_whitespace, text_digest, word_count
from tracemend.llm.exact_dedup import find_exact_duplicates
from tracemend.llm.html_extraction import (
    fit_weights,
    label_by_landmarks,
    sample_pages,
    with_main_text,
)
from tracemend.llm.jaccard_join import find_near_duplicates
from tracemend.llm.language_id import train_classifier, with_language
from tracemend.llm.line_dedup import drop_common_lines
from tracemend.llm.mixing import MixResult, mix_sources, cyclic_weights
from tracemend.llm.nearest_neighbours import nearest_neighbours
from tracemend.llm.packing import tokenize_into_pieces, pack_pieces
from tracemend.llm.substring_dedup import remove_repeated_passages
from tracemend.llm.token_counts import count_tokens
from tracemend.llm.tokenizer import resolve_tokenizer_path
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.sources.folders import materialize

END_ID = 1


def read_corpus(
    spark: SparkSession, corpus: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def standard_mix(docs: DataFrame, **options) -> MixResult:
    """Sample 150% of the corpus with cyclic weights 3, 1, 2, using each document at most twice."""
    return mix_sources(
        docs, cyclic_weights(3, 1, 2), share=1.5, max_epochs=2, **options
    )


def packing_list(docs: DataFrame) -> DataFrame:
    """Return each piece's position in packed 4,096-token sequences and its token id checksum."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(), END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def held_out() -> Column:
    """Return a predicate for rows excluded from training: a fifth of the ids, plus null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Report words sampled per document by the standard mix, with its source's size and target."""
    docs = read_corpus(spark, corpus)
    source_key = F.struct("source").alias("origin")
    doc_sizes = materialize(
        docs.select(
            doc_id(), text_digest(), F.col("source").cast("string"), word_count()
        )
        .toDF("doc_id", "digest", "source", "size")
        .select(
            "*", source_key, F.struct("doc_id", "digest", "source").alias("document")
        )
    )
    mix = standard_mix(doc_sizes, size=F.col("size"), digest=F.col("digest"))
    draw_counts = mix.draws.groupBy("row.document").agg(
        (F.max("epoch") + 1).alias("uses")
    )
    targets = mix.targets.select(source_key, "source_size", "target")
    with_target = lookup_join(
        doc_sizes, targets, "origin", hot=find_hot_keys(doc_sizes, "origin")
    )
    sampled_words = F.col("size") * F.coalesce("uses", F.lit(0))
    return lookup_join(with_target, draw_counts, "document").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and report word counts and a text checksum."""
    cleaned = remove_repeated_passages(read_corpus(spark, corpus), window=50)
    normalized_text = F.trim(collapse_whitespace(F.col("text")))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the ``packing_list`` for all documents in the corpus."""
    return packing_list(read_corpus(spark, corpus))


def token_counts(spark: SparkSession, corpus: str, limit: int = 2048) -> DataFrame:
    """Count bytes and tokens per document and flag those with more than ``limit`` tokens."""
    counts = count_tokens(read_corpus(spark, corpus), resolve_tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on a sample labelled by HTML landmarks."""
    pages = read_corpus(spark, corpus, "pages").select("page_id", "url", "html")
    weights = fit_weights(label_by_landmarks(sample_pages(pages)))
    n_chars = F.char_length("text").cast("bigint").alias("n_chars")
    return with_main_text(pages, weights).select("page_id", "url", "text", n_chars)


def nearest_vectors(
    spark: SparkSession, corpus: str, query_stride: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is a multiple of ``query_stride``."""
    vectors = read_corpus(spark, corpus, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_stride == 0), k=10
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a classifier trained without the held-out rows."""
    docs = read_corpus(spark, corpus)
    classifier = train_classifier(docs.filter(~held_out()))
    flagged_docs = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_language(flagged_docs, classifier).drop("text")


def common_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines found in 10 or more documents and report line counts and a text checksum."""
    cleaned = drop_common_lines(read_corpus(spark, corpus), min_documents=10)
    checksum = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", checksum)


def exact_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each document to the first one with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus(spark, corpus)).drop("digest")


def near_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    clusters = find_near_duplicates(
        read_corpus(spark, corpus), threshold=0.75, shingle_words=5
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")
