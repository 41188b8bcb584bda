"""Producer side: build requests from captured command outputs and publish them."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.operators.correlation import get_first_responses
from tracemend.operators.messages import build_requests, encode_requests
from tracemend.sources.folders import Folder
from tracemend.sources.tables import AppendTable
from tracemend.sources.topics import Topic

log = logging.getLogger(__name__)

# Status values for a capture or request.
NO_INPUT = "no_input"
WAITING = "waiting"
ANSWERED = "answered"
TIMED_OUT = "timed_out"


class Submission(NamedTuple):
    sent: int
    rejected: int


class Outbox:
    """Publishes requests and records each capture's request id in the ``sent`` table."""

    def __init__(self, folder: Folder, requests: Topic):
        self.sent = AppendTable(folder)
        self._requests = requests

    def submit(self, captures: DataFrame, batch_name: str | None = None) -> Submission:
        """Publish one request per capture, rejecting blank captures.

        The random ids are persisted before publishing, so retrying with the same ``batch_name``
        after a crash reuses them.
        """
        batch_name = batch_name or uuid.uuid4().hex
        self.sent.append(build_requests(captures), batch_name)
        requests = self.sent.read(batch_name)
        self._requests.publish(encode_requests(requests), batch_name)
        sent_count = requests.count()
        submission = Submission(sent_count, rejected=captures.count() - sent_count)
        log.info("sent %d request(s) and rejected %d blank capture(s)", *submission)
        return submission

    def answers(self, captures: DataFrame, responses: DataFrame) -> DataFrame:
        """Join submitted captures to decoded responses: capture_id, status, error_type and fix."""
        sent_ids = self.sent.read().select("capture_id", "request_id")
        first_responses = get_first_responses(responses.drop("value"))
        status = (
            F.when(F.col("request_id").isNull(), NO_INPUT)
            .when(F.col("response_offset").isNull(), WAITING)
            .otherwise(ANSWERED)
        )
        return (
            captures.select("capture_id")
            .join(
                sent_ids.join(first_responses, "request_id", "left"),
                "capture_id",
                "left",
            )
            .select("capture_id", status.alias("status"), "error_type", "fix")
        )
