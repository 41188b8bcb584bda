"""Validate edits to the rule table and apply the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.functions.text import or_empty
from tracemend.operators.frames import keep_last, create_local_dataframe
from tracemend.rules import LIVE, Rule, rule_fault
from tracemend.rules.loading import INCOMPLETE

PUT = "put"
DROP = "drop"

OK = "ok"
BAD_KIND = "bad_kind"
NO_ID = "no_id"


def with_verdict(edits: DataFrame) -> DataFrame:
    """Validate each edit independently and add ``verdict``: 'ok' or the first validation error.

    The errors are 'bad_kind', 'no_id', 'incomplete' (a put missing a required field), 'bad_pattern'
    and 'bad_group' (the template references a capture group that the pattern does not define).
    """
    kind = F.col("edit_kind")
    is_definition_incomplete = (or_empty("pattern") == "") | (
        or_empty("template") == ""
    )
    verdict = (
        F.when(~or_empty(kind).isin(PUT, DROP), BAD_KIND)
        .when(F.col("rule_id").isNull(), NO_ID)
        .when(kind == DROP, OK)
        .when(F.col("priority").isNull() | is_definition_incomplete, INCOMPLETE)
        .otherwise(F.coalesce("fault", F.lit(OK)))
    )
    validated = edits.join(
        _find_invalid_definitions(edits), ["pattern", "template"], "left"
    )
    return validated.select(*edits.columns, verdict.alias("verdict"))


def _find_invalid_definitions(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid (pattern, template) pairs with their validation errors.

    Validation runs on the driver, one partition at a time.
    """
    spark = edits.sparkSession
    definitions = (
        edits.select("pattern", "template").dropna().distinct().toLocalIterator()
    )
    invalid_definitions = [
        (*definition, error)
        for definition in definitions
        if (error := rule_fault(spark, Rule("", 0, *definition)))
    ]
    return create_local_dataframe(
        spark, invalid_definitions, "pattern string, template string, fault string"
    )


def apply_edits(rules: DataFrame, validated_edits: DataFrame) -> DataFrame:
    """Return the rule table after applying the latest valid edit for each rule.

    A put upserts the rule as live and records its edit_id. Applying the same edits is
    idempotent.
    """
    valid_edits = validated_edits.filter(F.col("verdict") == OK)
    latest_edits = keep_last(valid_edits, "rule_id", "edited_at", "edit_id")
    upserts = latest_edits.filter(F.col("edit_kind") == PUT).select(
        "rule_id",
        "priority",
        "pattern",
        "template",
        F.lit(LIVE).alias("stage"),
        F.col("edited_at").alias("added_at"),
        "edit_id",
    )
    unchanged_rules = rules.join(valid_edits, "rule_id", "left_anti")
    return unchanged_rules.unionByName(upserts, allowMissingColumns=True)
