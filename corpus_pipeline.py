"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the corpus directory. Each result is written to Parquet and read back by the next
stage, so losing an executor never recomputes more than one stage. Every stage except the last
preserves the document columns, including any extra ones. Texts are never truncated, and empty
input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tracemend.llm.exact_dedup import drop_exact_duplicates
from tracemend.llm.jaccard_join import drop_near_duplicates
from tracemend.llm.jobs import held_out, packing_list, read_corpus, standard_mix
from tracemend.llm.language_id import keep_identified, train_classifier
from tracemend.sources.folders import resolve_output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted language is more probable than all others combined.

    The classifier is trained on the documents' own labels. If there are no labels, every text
    containing a letter is kept. Null and empty texts are dropped, and duplicate rows are either
    all kept or all dropped.
    """
    return keep_identified(docs, train_classifier(docs.filter(~held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text.

    Each group keeps its lowest doc_id, nulls last. Null and empty texts are treated as equal, and
    duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters linked by a Jaccard similarity of at least 0.75 on 5-word shingles.

    Each cluster keeps its lowest doc_id, nulls last. Null or blank texts match no other text and
    are kept, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard source mix, producing one shuffled file per shard.

    A document sampled twice yields two rows. A null source is treated as a separate source, a null
    text counts as zero words, and duplicate rows are sampled or skipped together.
    """
    return standard_mix(docs).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each sampled row a position in a 4,096-token sequence.

    A null or empty text yields only the end token, and duplicate rows are each packed separately.
    """
    return packing_list(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Each stage is written under its name in ``output``, or in scratch space by default. Stages
    whose output already exists are skipped, so an interrupted run can be resumed.
    """
    output_folder = resolve_output_folder(spark, output)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not (output_folder / name).exists():
            output_folder.write_once(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet((output_folder / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.corpus, arguments.output)
