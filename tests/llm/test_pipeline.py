"""End-to-end tests that each pipeline stage feeds the next and that a run can be resumed."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import row_multiset, documents, mutate_text
from tracemend.llm.jobs import read_corpus


def test_each_stage_consumes_previous_stage_output(
    spark, small_archive, tmp_path, monkeypatch
):
    sample_df = read_corpus(spark, small_archive)
    text = sample_df.orderBy(sample_df.n_chars.desc()).first().text
    injected_rows = [
        (901, None),
        (902, "1 2 3"),
        (903, text.replace(" ", "  ")),
        (None, text),
    ]
    injected_rows.append((904, mutate_text(random.Random(1), text, 2)))
    docs_df = sample_df.unionByName(
        documents(spark, injected_rows * 2), allowMissingColumns=True
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    output_path = f"{tmp_path}/out"
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output_path)

    stage_dfs = [
        spark.read.parquet(f"{output_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    identified, exact_deduped, near_deduped, mixed = (
        list(row_multiset(df, "doc_id", "text").elements()) for df in stage_dfs
    )

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert (
        not {901, 902} & set(count_ids(identified))
        and len(identified) >= 0.98 * sample_df.count() + 6
    )
    assert count_ids(exact_deduped) == count_ids(
        row for row in brute_force.exact_copies(identified) if row[3]
    )
    assert count_ids(near_deduped) == count_ids(
        row for row in brute_force.near_duplicates(exact_deduped) if row[0] == row[2]
    )
    assert 904 in count_ids(exact_deduped) and 904 not in count_ids(near_deduped)
    assert set(mixed) <= set(near_deduped) and max(count_ids(mixed).values()) == 2
    words_before, words_after = (
        sum(len(brute_force.words(row[1])) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert 1.45 * words_before < words_after <= 1.501 * words_before
    assert count_ids(packed_df.filter("piece = 0").collect()) == count_ids(mixed)

    stubbed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stubbed_stages)
    assert row_multiset(
        corpus_pipeline.run(spark, str(tmp_path), output_path)
    ) == row_multiset(packed_df)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    empty_df = documents(spark, [], "lang string, source string")
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
