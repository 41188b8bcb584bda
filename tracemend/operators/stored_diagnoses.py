"""Incrementally update stored diagnoses as new requests arrive and rules change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.functions.diagnosis import matched_rule
from tracemend.operators.diagnosis import diagnose, filter_rule_hits, with_fix
from tracemend.operators.frames import with_pushdown_barrier
from tracemend.rules import BUILTIN_RULES, Rules, in_order
from tracemend.sources.folders import Folder
from tracemend.sources.tables import AppendTable, KeyedTable, MergeRule, VersionedTable

_DIAGNOSIS_SCHEMA = (
    "request_id string, request_offset bigint, error_type string, fix string"
)
_MERGE_BY_LATEST_REQUEST = MergeRule(
    ["request_id"],
    highest=["request_offset", "error_type", "fix"],
    summed=["deliveries"],
)
_MERGE_BY_RULE_VERSION = MergeRule(
    ["request_offset"], highest=["rule_version", "rule_id", "fix"]
)


class CurrentDiagnoses:
    """Maintains the latest diagnosis and the delivery count for each request id.

    ``table`` holds the diagnoses and ``unidentified`` holds requests with a null id. Each batch is
    first appended to the ``applied`` write-ahead log, skipping offsets that are already logged,
    and the table is then updated from that log. All three are plain Parquet.
    """

    def __init__(self, folder: Folder, rules: Rules = BUILTIN_RULES):
        self.table = VersionedTable(
            folder / "diagnoses", f"{_DIAGNOSIS_SCHEMA}, deliveries bigint"
        )
        self.applied = AppendTable(folder / "applied", _DIAGNOSIS_SCHEMA)
        self.unidentified = AppendTable(folder / "unidentified")
        self._rules = rules

    def merge(self, requests: DataFrame) -> bool:
        """Upsert diagnoses for a batch of requests and return whether the table changed.

        Requests are deduplicated against earlier batches by offset, so batches may have arbitrary
        boundaries, overlap and arrive out of order.
        """
        offset = F.col("request_offset")
        in_range = offset.between(*requests.agg(F.min(offset), F.max(offset)).first())

        def filter_new_offsets(df: DataFrame, log: AppendTable) -> DataFrame:
            if not log.parts():
                return df
            logged_offsets = log.read().filter(in_range).select(offset)
            return df.join(logged_offsets, "request_offset", "left_anti")

        has_id = F.col("request_id").isNotNull()
        self.unidentified.append(
            filter_new_offsets(requests.filter(~has_id), self.unidentified)
        )
        if not filter_new_offsets(
            requests.filter(has_id).select(offset), self.applied
        ).isEmpty():
            diagnoses = diagnose(requests.filter(has_id), self._rules)
            entries = diagnoses.select(offset, "request_id", "error_type", "fix")
            self.applied.append(
                filter_new_offsets(entries, self.applied),
                f"{len(self.applied.parts()):010d}",
            )
        return self._catch_up()

    def _catch_up(self) -> bool:
        """Merge the trailing log parts not yet reflected in the table's total delivery count."""
        diagnoses = self.table.read()
        pending_count = self.applied.read().count() - (
            diagnoses.agg(F.sum("deliveries")).first()[0] or 0
        )
        if pending_count == 0:
            return False
        parts = self.applied.parts()
        while pending_count > 0:
            part = self.applied.read(parts.pop())
            pending_count -= part.count()
            diagnoses = diagnoses.unionByName(part.withColumn("deliveries", F.lit(1)))
        self.table.replace(_MERGE_BY_LATEST_REQUEST.apply(diagnoses))
        self.table.tidy()
        return True


class VersionedDiagnoses(KeyedTable):
    """Stores rule_id and fix by request_offset, with the rule version that last updated the row."""

    def __init__(self, folder: Folder):
        super().__init__(folder, _MERGE_BY_RULE_VERSION)

    def store(self, requests: DataFrame, rules: Rules, rule_version: int) -> None:
        """Diagnose all requests and overwrite the table with the results."""
        version = F.lit(rule_version).alias("rule_version")
        self.replace(
            diagnose(requests, rules).select(
                "request_offset", "rule_id", "fix", version
            )
        )

    def revise(self, changes: DataFrame, rule_version: int) -> None:
        """Upsert the output of ``find_changed_diagnoses`` without reading or writing other rows."""
        updates = changes.select(
            "request_offset",
            F.col("new_rule_id").alias("rule_id"),
            F.col("new_fix").alias("fix"),
            F.lit(rule_version).alias("rule_version"),
        )
        self.merge(updates)


def find_changed_diagnoses(
    requests: DataFrame, current_rules: Rules, added_rules: Rules
) -> DataFrame:
    """Return old_rule_id, new_rule_id and new_fix for requests whose top match is an added rule.

    Only requests that match an added rule are evaluated against the current rules.
    """
    ordered_ids = F.lit(
        [rule.rule_id for rule in in_order([*current_rules, *added_rules])]
    ).cast("array<string>")
    old_id = F.col("old_rule_id")
    new_id = F.col("rule_id")
    candidates = filter_rule_hits(requests, added_rules)
    changed = with_pushdown_barrier(
        candidates, "old_rule_id", matched_rule("error", current_rules)
    ).filter(
        old_id.isNull()
        | (
            F.array_position(ordered_ids, new_id)
            < F.array_position(ordered_ids, old_id)
        )
    )
    return with_fix(changed, added_rules).select(
        "request_offset",
        old_id,
        new_id.alias("new_rule_id"),
        F.col("fix").alias("new_fix"),
    )
