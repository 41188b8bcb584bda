"""Mine message templates with variable slots and generate draft rules from them."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.functions.search import casefold_bytes
from tracemend.mining.families import with_node_id
from tracemend.operators.answer_cache import filter_answered_calls, with_request_details
from tracemend.operators.bloom import apply_bloom_filter
from tracemend.operators.diagnosis import filter_rule_misses, with_signature
from tracemend.operators.frames import with_pushdown_barrier
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.reports.measures import example_offset, request_count
from tracemend.rules import TRIAL, Rules
from tracemend.rules.patterns import to_spark_regex
from tracemend.sources.folders import Steps, materialize

SLOT = "<*>"

# A word, which may be a path, an address or a dotted name. In a signature '#' stands for digits.
_WORD_CHARACTERS = r"\w#./@-"
_WORD_PATTERN = f"(?U)[{_WORD_CHARACTERS}]+"

# Leading and trailing text that a terminal hides: overwritten progress output and colour codes.
_ANSI_COLOUR_PATTERN = r"(?:\x1b\[[#;]*m)"
_HIDDEN_TEXT_PATTERN = (
    rf"(?s)\A(?:.*\r)?{_ANSI_COLOUR_PATTERN}*+|{_ANSI_COLOUR_PATTERN}\z"
)

_MIN_FIXED_WORDS = 3
_MIN_FIXED_LETTERS = 8
_PRIORITY_STEP = 10
_MIN_AGREEMENT = 0.5
_MAX_MATCHES_PER_REQUEST = 1.5

# In bytes, largest first. Each size in use adds a lookup at every position of every text.
_NGRAM_SIZES = (12, 6, 3, 2, 1, 0)
_MIN_SELECTIVE_NGRAM_SIZE = 3


def with_template(signatures: DataFrame) -> DataFrame:
    """Add template and slot_values columns to a DataFrame of distinct signatures.

    Signatures with the same punctuation and spacing are compared word by word. A word's support is
    the number of those signatures that have it at the same position. Fixed words recur in every
    variant of a message, so a word is a slot if its support is at most half that of the third most
    frequent word in its line (the median word, for short lines). Each distinct signature counts
    once, so a value that one robot sends a million times is not mistaken for fixed text.
    """
    nodes = with_node_id(
        signatures.withColumn(
            "line", F.regexp_replace("signature", _HIDDEN_TEXT_PATTERN, "")
        )
    )
    separators = F.split("line", _WORD_PATTERN)
    exploded_words = F.posexplode(
        F.regexp_extract_all("line", F.lit(_WORD_PATTERN), 0)
    ).alias("place", "word")
    words = nodes.withColumn("shape", F.xxhash64(separators)).select(
        "node", "shape", exploded_words
    )
    join_keys = ("shape", "place", "word")
    support = words.groupBy(*join_keys).agg(F.count("*").alias("support"))
    rank = F.least(F.shiftright(F.size("words") + 1, 1), F.lit(_MIN_FIXED_WORDS))
    lines = (
        lookup_join(words, support, *join_keys, hot=find_hot_keys(words, *join_keys))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "support"))).alias(
                "words"
            )
        )
        .withColumn(
            "fixed_support",
            F.element_at(F.sort_array("words.support", asc=False), rank),
        )
    )

    def is_slot(word: Column) -> Column:
        return word["support"] * 2 <= F.col("fixed_support")

    masked_words = F.transform(
        "words", lambda word: F.when(is_slot(word), SLOT).otherwise(word["word"])
    )
    template_parts = F.zip_with(
        separators, masked_words, lambda sep, word: F.concat_ws("", sep, word)
    )
    slot_values = F.filter("words", is_slot)["word"]
    return nodes.join(lines, "node", "left").select(
        *signatures.columns,
        F.coalesce(F.array_join(template_parts, ""), "line").alias("template"),
        F.coalesce(slot_values, F.array()).alias("slot_values"),
    )


def summarise_templates(templated: DataFrame) -> DataFrame:
    """Return slot, signature and request counts and an example request offset per template.

    Expects the output of ``aggregate_miss_signatures`` after applying ``with_template``.
    """
    return templated.groupBy("template").agg(
        F.max(F.size("slot_values")).alias("slots"),
        F.count("*").alias("signatures"),
        F.sum("requests").alias("requests"),
        F.min("example_offset").alias("example_offset"),
    )


def propose_rules(requests: DataFrame, calls: DataFrame, rules: Rules) -> DataFrame:
    """Draft a trial rule for every unmatched error template that the model has answered.

    The first five columns follow the rule table schema. Drafts are prioritised by request count,
    after all existing rules. A draft's fix is the model's most common answer for its template, with
    slot values replaced by capture placeholders. agreement is that answer's share of all answers,
    and matches is the number of currently unmatched requests that the pattern matches.

    Drafts need manual editing and approval. Three flags highlight likely problems:

    - low_agreement: most answers differ from the selected one.
    - too_wide: the pattern matches over 1.5 times as many requests as it was derived from.
    - too_short: the template has fewer than 8 fixed letters.
    """
    misses = materialize(
        with_signature(filter_rule_misses(requests, rules)).select(
            "request_offset", "request_id", "error", "signature"
        )
    )
    signatures = misses.groupBy("signature").agg(request_count(), example_offset())
    templated = materialize(with_template(signatures))
    answers = with_request_details(
        filter_answered_calls(calls).distinct(), misses, "signature"
    )
    rule_id = F.concat(F.lit("draft-"), F.substring(F.sha2("template", 256), 1, 16))
    drafts = materialize(
        summarise_templates(templated)
        .join(_most_common_answers(answers, templated), "template")
        .withColumns(
            {"rule_id": rule_id, "pattern": template_to_pattern(F.col("template"))}
        )
    )
    # The unpartitioned window is safe: a billion requests yield at most 45,000 distinct counts.
    rank = F.row_number().over(Window.orderBy(F.desc("requests")))
    last_priority = max((rule.priority for rule in rules), default=0)
    priorities = drafts.select("requests").distinct()
    priorities = priorities.withColumn(
        "priority", last_priority + _PRIORITY_STEP * rank
    )
    letter_count = F.length(F.regexp_replace("template", r"\P{L}", ""))
    return (
        lookup_join(
            drafts, priorities, "requests", hot=find_hot_keys(drafts, "requests")
        )
        .join(_count_matches(drafts, misses), "pattern", "left")
        .fillna(0, ["matches"])
        .select(
            "rule_id",
            "priority",
            "pattern",
            F.col("fix").alias("template"),
            F.lit(TRIAL).alias("stage"),
            F.col("template").alias("error_template"),
            "requests",
            "answers",
            "agreement",
            "matches",
            (F.col("agreement") < _MIN_AGREEMENT).alias("low_agreement"),
            (F.col("matches") > _MAX_MATCHES_PER_REQUEST * F.col("requests")).alias(
                "too_wide"
            ),
            (letter_count < _MIN_FIXED_LETTERS).alias("too_short"),
        )
    )


def template_to_pattern(template: Column) -> Column:
    """Convert a template to a rule regex with one capture group per slot."""
    escaped = F.regexp_replace(template, r"[\\.^$*+?()\[\]{}|]", r"\\$0")
    with_digits = F.replace(escaped, F.lit("#"), F.lit("[0-9#]+"))
    pattern = F.replace(
        with_digits, F.lit(SLOT.replace("*", r"\*")), F.lit(f"([{_WORD_CHARACTERS}]+)")
    )
    # Anchor a leading slot to a word boundary so the match is not retried from every character.
    word_start = F.when(template.startswith(SLOT), f"(?:^|[^{_WORD_CHARACTERS}])")
    return F.concat_ws("", word_start, pattern)


def _count_matches(drafts: DataFrame, misses: DataFrame) -> DataFrame:
    """Count the requests matched by each draft, returning (pattern, matches) rows.

    Each pattern is only evaluated on the distinct texts that contain its rarest n-gram (the clue
    column), a short byte sequence from the template's fixed text. N-grams are checked at every
    position because a match may begin or end inside a word. Rarity is measured across all texts,
    so the number of candidate pairs scales with the matches rather than with a full cross join.
    """
    with Steps() as steps:
        error_counts = misses.groupBy("error").agg(request_count())
        texts = steps.keep(
            error_counts.withColumn("node", F.monotonically_increasing_id())
        )
        draft_ngrams = steps.keep(_extract_draft_ngrams(drafts))
        ngram_counts = steps.keep(
            _find_ngram_occurrences(texts, draft_ngrams).groupBy("clue").count()
        )
        rarest_ngrams = steps.keep(
            lookup_join(
                draft_ngrams,
                ngram_counts,
                "clue",
                hot=find_hot_keys(draft_ngrams, "clue"),
            )
            .groupBy("pattern")
            .agg(F.min(F.struct("count", "clue"))["clue"].alias("clue"))
        )
        occurrences = steps.keep(
            _find_ngram_occurrences(texts, rarest_ngrams).distinct()
        )
        candidates = (
            lookup_join(
                occurrences,
                rarest_ngrams,
                "clue",
                how="inner",
                hot=find_hot_keys(occurrences, "clue"),
            )
            .groupBy("node")
            .agg(F.collect_list("pattern").alias("patterns"))
        )
        return materialize(
            texts.join(candidates, "node")
            .select("error", "requests", F.explode("patterns").alias("pattern"))
            .filter(F.rlike("error", F.concat(F.lit(to_spark_regex("")), "pattern")))
            .groupBy("pattern")
            .agg(F.sum("requests").alias("matches"))
        )


def _extract_draft_ngrams(drafts: DataFrame) -> DataFrame:
    """Return (pattern, clue) rows, using the largest n-gram size that fits each fixed segment.

    Very short segments, such as a single space, are only used if the template has no longer one.
    """

    def get_ngram_size(segment: Column) -> Column:
        return F.coalesce(
            *(F.when(F.length(segment) >= size, size) for size in _NGRAM_SIZES)
        )

    segments = F.transform(F.split("template", re.escape(SLOT)), _normalise_to_bytes)
    min_size = F.least(
        F.array_max(F.transform(segments, get_ngram_size)),
        F.lit(_MIN_SELECTIVE_NGRAM_SIZE),
    )
    sized_segments = (
        drafts.select(
            "pattern", min_size.alias("least_size"), segments.alias("stretches")
        )
        .withColumn("text", F.explode("stretches"))
        .withColumn("size", get_ngram_size(F.col("text")))
        .filter(F.col("size") >= F.col("least_size"))
    )
    return _explode_ngrams(sized_segments, "pattern").distinct()


def _find_ngram_occurrences(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return a (node, clue) row per occurrence of ``ngrams``, plus Bloom filter false positives."""
    sizes = [size for (size,) in ngrams.select(F.length("clue")).distinct().collect()]
    normalised = with_pushdown_barrier(
        texts, "text", _normalise_to_bytes(F.col("error"))
    )
    sized_texts = normalised.withColumn(
        "size", F.explode(F.lit(sorted(sizes)).cast("array<int>"))
    )
    return apply_bloom_filter(_explode_ngrams(sized_texts, "node"), ngrams, "clue")


def _explode_ngrams(df: DataFrame, key_col: str) -> DataFrame:
    """Explode ``text`` into n-grams of ``size`` bytes, returning ``key_col`` and clue."""
    last_start = F.greatest(F.length("text") - F.col("size") + 1, F.lit(1))
    positions = df.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    return positions.select(key_col, F.substr("text", "start", "size").alias("clue"))


def _normalise_to_bytes(text: Column) -> Column:
    """Normalise case and digits, which draft patterns ignore, and cast the text to binary.

    The result is upper case because the lower-case form of sigma depends on its position in a word.
    """
    uppercased = F.upper(casefold_bytes(text).cast("string"))
    return F.regexp_replace(uppercased, "[0-9#]+", "#").cast("binary")


def _most_common_answers(answers: DataFrame, templated: DataFrame) -> DataFrame:
    """Return each template's most common generalised answer (fix), answer count and agreement."""

    def generalise(token: Column) -> Column:
        slot_index = F.array_position("slot_values", token)
        return F.when(
            slot_index.between(1, 9), F.format_string("{%d}", slot_index)
        ).otherwise(token)

    # Replace the braces of text that looks like a capture placeholder so it is not interpolated.
    sanitised = F.regexp_replace("answer", r"\{([1-9](?::root)?)\}", "($1)")
    tokens = F.regexp_extract_all(
        sanitised, F.lit(rf"{_WORD_PATTERN}(?<!\.)|(?s:.)"), 0
    )
    fix = F.array_join(F.transform(tokens, generalise), "")
    most_common = F.max(F.struct("votes", (-F.length("fix")).alias("brevity"), "fix"))
    answer_counts = answers.groupBy("signature", "answer").count()
    return (
        lookup_join(answer_counts, templated, "signature", how="inner")
        .groupBy("template", fix.alias("fix"))
        .agg(F.sum("count").alias("votes"))
        .groupBy("template")
        .agg(
            most_common["fix"].alias("fix"),
            F.sum("votes").alias("answers"),
            (F.max("votes") / F.sum("votes")).alias("agreement"),
        )
    )
