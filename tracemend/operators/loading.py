"""Load raw messages into typed tables and quarantine malformed records for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.operators.messages import decode_requests
from tracemend.sources.folders import Folder
from tracemend.sources.tables import VersionedTable


def clear_readable_payloads(decoded: DataFrame) -> DataFrame:
    """Set the raw ``value`` to null for messages that were parsed successfully."""
    return decoded.withColumn("value", F.when(~F.col("readable"), F.col("value")))


def filter_readable(decoded: DataFrame) -> DataFrame:
    """Return successfully parsed messages, without their raw payloads."""
    return decoded.filter("readable").drop("value")


def filter_unreadable(decoded: DataFrame) -> DataFrame:
    """Return malformed messages, with their offsets and raw payloads."""
    return decoded.filter(~F.col("readable"))


class RequestLoader:
    """Loads request messages into a typed table and quarantines malformed ones.

    A single write produces both partitions, ``kind=requests`` and ``kind=quarantine``, so each
    message is parsed once and a rerun overwrites both together.
    """

    def __init__(self, folder: Folder):
        self._stored = VersionedTable(folder)

    def load(self, messages: DataFrame) -> None:
        kind = F.when(F.col("readable"), "requests").otherwise("quarantine")
        self._stored.replace(
            clear_readable_payloads(decode_requests(messages)), kind=kind
        )

    def requests(self) -> DataFrame:
        return filter_readable(self._stored.read())

    def quarantined(self) -> DataFrame:
        return filter_unreadable(self._stored.read())
