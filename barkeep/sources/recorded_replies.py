"""A quote source backed by a table of recorded service replies, for replaying or simulating many days of runs at once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, sequence

from barkeep.sources.documents import is_usable, read_envelopes
from barkeep.sources.quote_service import TIMEOUT_SECONDS, FetchPolicy

_REQUEST_KEY = ["symbol", "day"]


@dataclass(frozen=True)
class RecordedReplies:
    """Serves `requests` (one row per `symbol` and `day`) from a table with the `schemas.SERVICE_REPLIES` schema."""

    replies: DataFrame
    policy: FetchPolicy = FetchPolicy()
    timeout_seconds: int = TIMEOUT_SECONDS

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Return all replies within the retry limit and timeout, even if an earlier attempt succeeded."""
        within_retry_limit = col("attempt").between(1, self.policy.retries + 1)
        timely_replies = self.replies.where(
            within_retry_limit & (col("reply_seconds") <= self.timeout_seconds)
        )
        return timely_replies.join(requests, _REQUEST_KEY, "left_semi")

    def attempts(self, requests: DataFrame) -> DataFrame:
        """Return the policy's attempts up to the first usable reply, with the elapsed `seconds` at the end of each.

        An attempt that times out takes the full timeout and has a null `http_status` and `body`.
        """
        envelopes = read_envelopes(self(requests).withColumn("sent", col("body")))
        replies = envelopes.select(
            *_REQUEST_KEY,
            "attempt",
            "reply_seconds",
            "http_status",
            "sent",
            is_usable().alias("ends")
        )
        attempt_numbers = sequence(lit(1), lit(self.policy.retries + 1))
        allowed_attempts = requests.select(
            *_REQUEST_KEY, explode(attempt_numbers).alias("attempt")
        )
        attempt_window = Window.partitionBy(*_REQUEST_KEY).orderBy("attempt")
        cumulative_wait = F.sum(
            coalesce("reply_seconds", lit(self.timeout_seconds))
        ).over(attempt_window)
        return (
            allowed_attempts.join(replies, [*_REQUEST_KEY, "attempt"], "left")
            .withColumn(
                "seconds",
                cumulative_wait
                + (col("attempt") - 1) * self.policy.retry_delay_seconds,
            )
            .withColumn(
                "is_needed",
                count_if("ends").over(
                    attempt_window.rowsBetween(Window.unboundedPreceding, -1)
                )
                == 0,
            )
            .where("is_needed")
            .select(
                *_REQUEST_KEY,
                "attempt",
                "seconds",
                "http_status",
                col("sent").alias("body")
            )
        )
