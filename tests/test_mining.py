"""Tests for clustering, similarity search, template mining and rule proposals.

Results are checked against brute-force references and synthetic data with known structure.
"""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.support import time_at, sorted_rows, run_sql, table
from tracemend import diagnose, read_rules
from tracemend.mining import similarity
from tracemend.mining.components import connected_components
from tracemend.mining.families import cluster_signatures
from tracemend.mining.similarity import find_similar_known_signatures
from tracemend.mining.templates import propose_rules, template_to_pattern, with_template
from tracemend.operators.frames import create_local_dataframe
from tracemend.plans import rule_upkeep as jobs
from tracemend.plans import sql
from tracemend.rules import BUILTIN_RULES


def groups(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for member, group in pairs:
        members[group].add(member)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("chunk_edges", [1, 50, 1_000_000])
def test_connected_components_are_independent_of_chunk_size(spark, chunk_edges):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 300), 600)
    star = range(1000, 1400)
    clique = range(2**62, 2**62 + 12)
    edges = [
        *pairwise(chain),
        *((leaf, star[7]) for leaf in star),
        *((source, target) for source in clique for target in clique),
        (5000, 5001),
    ]
    graph = create_local_dataframe(spark, edges, "source bigint, target bigint")
    actual = sorted_rows(connected_components(graph, chunk_edges))
    assert len(actual) == 600 + 400 + 12 + 2
    assert groups(actual) == set(map(frozenset, (chain, star, clique, (5000, 5001))))


def test_signature_clustering_is_transitive(spark):
    chain = [
        " ".join("b" * num_edits + "a" * (300 - num_edits)) for num_edits in range(301)
    ]
    singletons = ["w x y z", "w x y q", "p q r s t", "p r q s t"]
    rows = [(text, 2) for text in chain + singletons]
    signatures = create_local_dataframe(
        spark, rows, "signature string, requests bigint"
    )
    expected = [(text, chain[0], 602) for text in chain] + [
        (text, text, 2) for text in singletons
    ]
    assert sorted_rows(cluster_signatures(signatures)) == sorted(expected)


def check_neighbours(signatures: list[tuple[str, bool]], actual: list[tuple]) -> None:
    words = {
        text: set(map(str.lower, re.findall("[A-Za-z]+", text)))
        for text, _ in signatures
    }
    known = {text for text, is_known in signatures if is_known}

    def jaccard(left: str, right: str) -> float:
        return len(words[left] & words[right]) / (len(words[left] | words[right]) or 1)

    best_scores = {
        text: max(jaccard(text, other) for other in known)
        for text in words.keys() - known
    }
    assert [row[0] for row in actual] == sorted(
        text for text, score in best_scores.items() if score >= 0.6
    )
    assert actual
    for text, neighbour, score in actual:
        assert neighbour in known
        assert score == jaccard(text, neighbour) >= max(0.6, best_scores[text] - 0.1)


def test_new_signatures_get_approximate_nearest_neighbours(spark, archive):
    query = """-- uses: constants, archived_texts, texts
        SELECT signature, count(cause) > 0 AS known
        FROM texts LEFT JOIN triage_labels USING (request_id)
        WHERE signature IS NOT NULL GROUP BY signature
    """
    signatures = [
        tuple(row.values())
        for row in run_sql(sql.expand_dependencies(query), archive).to_pylist()
    ]
    check_neighbours(
        signatures, sorted_rows(jobs.similar_triaged_errors(spark, archive))
    )


def test_finds_neighbours_in_unstructured_texts(spark):
    rng = random.Random(2)
    vocabulary = "abcdefghijklmnoP"
    texts = sorted(
        {" ".join(rng.sample(vocabulary, rng.randint(1, 10))) for _ in range(500)}
    )
    signatures = [(text, rng.random() < 0.2) for text in texts] + [
        ("#", False),
        ("##", True),
    ]
    df = create_local_dataframe(spark, signatures, "signature string, known boolean")
    check_neighbours(signatures, sorted_rows(find_similar_known_signatures(df)))


def test_candidate_pairs_scale_linearly_for_random_signatures(spark, monkeypatch):
    pair_counts = []
    most_similar = similarity._most_similar

    def most_similar_spy(pairs, word_lists):
        pair_counts.append(pairs.count())
        return most_similar(pairs, word_lists)

    monkeypatch.setattr(similarity, "_most_similar", most_similar_spy)
    rng = random.Random(3)
    vocabulary = ["".join(letters) for letters in product("abcdefg", repeat=3)][:300]
    for size in (4_000, 8_000):
        samples = [rng.sample(vocabulary, 12) for _ in range(size)]
        signatures = [
            (" ".join(words[:10]), i % 2 == 0) for i, words in enumerate(samples)
        ]
        near_duplicates = {" ".join(words[2:]) for words in samples[:400:2]}
        signatures += [(text, False) for text in near_duplicates]
        df = create_local_dataframe(
            spark, signatures, "signature string, known boolean"
        )
        matched = {row[0] for row in sorted_rows(find_similar_known_signatures(df))}
        assert len(matched & near_duplicates) >= 0.95 * len(near_duplicates)
    assert pair_counts[1] < 2.5 * pair_counts[0]


def test_recovers_templates_from_synthetic_signatures(spark):
    names = ["ab", "cd.io", "e/f", "größe", "h#", "ij"]
    expected = {
        f"{a}: lock '{b}' is held": "<*>: lock '<*>' is held"
        for a, b in pairwise(names)
    }
    expected |= {f"no route to {name}": "no route to <*>" for name in names}
    expected |= {
        f"{name} exceeded its budget": "<*> exceeded its budget" for name in names
    }
    # Synthetic ANSI colour codes and an overwritten progress bar, which a terminal would not show.
    expected["#% done\r\x1b[#;#mno route to kl\x1b[#m"] = "no route to <*>"
    expected |= {
        f"{a} {b} {c} failed at step {d}": "<*> <*> <*> failed at step <*>"
        for a, b, c, d in product("pqr", repeat=4)
    }
    expected |= {text: text for text in ("one of a kind, really", "???")}
    signatures = create_local_dataframe(
        spark, [[text] for text in expected], "signature string"
    )
    assert (
        dict(sorted_rows(with_template(signatures), "signature", "template"))
        == expected
    )


def test_templates_cover_all_misses_and_match_their_examples(spark, archive):
    query = """-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
        SELECT request_offset, text, signature FROM diagnoses
        WHERE rule_id IS NULL AND signature IS NOT NULL
    """
    misses = run_sql(sql.expand_dependencies(query), archive).to_pydict()
    texts = dict(zip(misses["request_offset"], misses["text"], strict=True))
    pattern = template_to_pattern(F.col("template"))
    templates = (
        jobs.mine_error_templates(spark, archive)
        .withColumn("pattern", pattern)
        .collect()
    )
    assert sum(row.requests for row in templates) == len(texts)
    signatures = set(misses["signature"])
    assert sum(row.signatures for row in templates) == len(signatures) > len(templates)
    for row in templates:
        match = re.search(row.pattern, texts[row.example_offset])
        assert match and len(match.groups()) == row.slots


def test_draft_rule_generalises_to_unseen_variant(spark):
    names = ["alpha", "beta", "gamma", "delta"]
    texts = {name: f"sync: lease {len(name)} on ({name}) ran out" for name in names}
    texts |= {"hit": "Killed", "unasked": "something else entirely"}
    answers = {name: f" Renew {name}.\n" for name in names} | {
        "delta": "Reboot",
        "hit": "Ignored",
    }
    requests = table(
        spark, "requests", ({"request_id": k, "error": v} for k, v in texts.items())
    )
    calls = table(
        spark,
        "model_calls",
        (
            {"request_id": key, "started_at": time_at(), "choices": [{"text": text}]}
            for key, text in answers.items()
        ),
    )
    drafts = propose_rules(requests, calls.union(calls), BUILTIN_RULES)
    actual = sorted_rows(
        drafts, "template", "stage", "requests", "answers", "agreement", "matches"
    )
    assert actual == [("Renew {1}.", "trial", 4, 4, 0.75, 4)]
    unseen = table(spark, "requests", [{"error": "sync: lease 120 on (omega) ran out"}])
    assert sorted_rows(diagnose(unseen, read_rules(drafts)), "fix") == [
        ("Renew omega.",)
    ]


def test_drafts_are_valid_rules_with_correct_match_counts_and_flags(spark, archive):
    query = """-- uses: constants, archived_texts, texts, live_rules, hits, diagnoses
        SELECT text FROM diagnoses WHERE rule_id IS NULL AND signature IS NOT NULL
    """
    misses = run_sql(sql.expand_dependencies(query), archive)["text"].to_pylist()
    drafts = jobs.propose_rules(spark, archive)
    assert read_rules(drafts)
    for draft in drafts.collect():
        match_count = sum(
            map(bool, map(re.compile(draft.pattern, re.IGNORECASE).search, misses))
        )
        assert draft.matches == match_count >= draft.requests
        assert draft.too_wide == (match_count > 1.5 * draft.requests)
        assert draft.low_agreement == (draft.agreement < 0.5)


def test_drafts_every_answered_template_and_flags_low_quality_rules(spark):
    texts = [f"job stopped {'!' * count} early" for count in range(1, 61)] + ["job"] * 3
    records = ({"request_id": f"r{n}", "error": text} for n, text in enumerate(texts))
    requests = table(spark, "requests", records)
    calls = table(
        spark,
        "model_calls",
        ({"request_id": f"r{n}", "choices": [{"text": f"{n}"}]} for n in range(63)),
    )
    drafts = propose_rules(requests, calls, BUILTIN_RULES)
    flags = sorted_rows(drafts, "matches", "low_agreement", "too_wide", "too_short")
    assert flags == [(1, False, False, False)] * 60 + [(63, True, True, True)]


def drafts_for(spark, answered, unanswered=()):
    """Return the draft rules proposed when only the ``answered`` texts have model completions."""
    records = (
        {"request_id": f"r{n}", "error": t}
        for n, t in enumerate([*answered, *unanswered])
    )
    calls = (
        {"request_id": f"r{n}", "choices": [{"text": "Retry"}]}
        for n in range(len(answered))
    )
    requests = table(spark, "requests", records)
    calls = table(spark, "model_calls", calls)
    return propose_rules(requests, calls, BUILTIN_RULES).collect()


def test_draft_without_interior_word_is_not_evaluated_on_every_text(spark, monkeypatch):
    # Synthetic error messages.
    names = ["".join(letters) for letters in product("bdfg", "aeiu", "lrst")]
    texts = [text for name in names for text in (f"{name}{name}Exception", f"{name}'")]
    evaluation_count = spark.sparkContext.accumulator(0)
    rlike = F.rlike

    @F.udf("string")
    def count_evaluation(text, pattern):
        evaluation_count.add(1)
        return pattern

    monkeypatch.setattr(
        F, "rlike", lambda text, pattern: rlike(text, count_evaluation(text, pattern))
    )
    assert [draft.matches for draft in drafts_for(spark, texts)] == [1] * len(texts)
    assert len(texts) <= evaluation_count.value <= 2 * len(texts)


def test_match_counts_include_substring_case_and_numeric_variants(spark):
    # Synthetic error messages.
    answered = [
        "GlimmerException",
        "ΟΔΟΣ",
        "größe'",
        "x7",
        "!",
        "<*>",
        "ab12cd#3ef",
        "데이터",
    ]
    variants = [
        "a.MyGLİMMERExceptionZ",
        "οδοσα",
        "ZUGRÖẞE'",
        "0X123!",
        "9ab0CD45ef6\nend",
        "새데이터",
    ]
    drafts = drafts_for(spark, answered, variants)
    assert len(drafts) == len(answered)
    for draft in drafts:
        search = re.compile(draft.pattern, re.IGNORECASE).search
        assert draft.matches == sum(map(bool, map(search, answered + variants))) > 1
