"""What happens to a judged message: acknowledge it, have it redelivered, or dead-letter it.

Each receive ends for the first of these reasons that applies:

=================  ========  =========================================================
reason             decision
=================  ========  =========================================================
malformed          RETRY     the body is not one JSON value
unknown_type       TO_DLQ    no contract has this event type
invalid            TO_DLQ    the payload breaks its contract
store_retryable    RETRY     the write to the store failed with a passing error
store_fatal        TO_DLQ    it failed with any other error
empty_key          TO_DLQ    the store takes no event without an id
accepted           ACK       stored, or a duplicate of a stored event
=================  ========  =========================================================

A receive depends only on the message and on the faults of its own calls, so all receives of a
message are worked out in one pass over the data, without a loop of jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from sluiceway.functions.sql import is_in
from sluiceway.operators.keyed import first_per_key
from sluiceway.operators.reuse import evaluate_once
from sluiceway.schemas import EVENT_KEY

# Store errors that may pass by themselves. Every other code is final.
RETRYABLE_ERRORS = (
    "DeadlineExceeded",
    "NetworkTimeout",
    "ProvisionedThroughputExceeded",
    "RequestLimitExceeded",
    "Throttling",
    "InternalServerError",
)


@dataclass(frozen=True)
class RedeliveryPolicy:
    """How the queue treats a message that is not acknowledged."""

    max_receives: int = 3
    visibility_seconds: int = 30

    def time_of(self, receive_no: str) -> str:
        """SQL for the time of a message's receive with that number."""
        return (
            f"sent_at + ({receive_no} - 1) * INTERVAL {self.visibility_seconds} SECONDS"
        )


def is_retryable(error_code: str) -> str:
    """SQL for whether a store error is worth another attempt."""
    return f"coalesce({is_in(error_code, RETRYABLE_ERRORS)}, false)"


def receive_once(
    judged: DataFrame, faults: DataFrame, queue: RedeliveryPolicy = RedeliveryPolicy()
) -> DataFrame:
    """Handle the next receive of each message; see ``settle`` for the columns."""
    return _follow(judged, faults, queue, receives=1)


def settle(
    judged: DataFrame, faults: DataFrame, queue: RedeliveryPolicy = RedeliveryPolicy()
) -> DataFrame:
    """Receive each message until it is acknowledged or dead-lettered.

    The row describes the last receive: ``receive_no``, ``reason``, ``decision`` and
    ``redeliver``. ``outcome`` is ACK, SENT_TO_DLQ, or MOVED_TO_DLQ when the queue gave up, and
    ``settled_at`` says when; both are null while a message is still to be redelivered.
    """
    return _follow(judged, faults, queue, receives=queue.max_receives)


def explode_receives(handled: DataFrame) -> DataFrame:
    """One row per receive that led up to each handled message's last one."""
    receives = handled.withColumnRenamed("receive_no", "last_receive_no").withColumn(
        "receive_no", expr("explode(sequence(first_receive_no, last_receive_no))")
    )
    only_last = {
        name: expr(f"if(receive_no = last_receive_no, {name}, NULL)")
        for name in ("outcome", "settled_at")
    }
    return _with_decision(receives).withColumns(only_last).drop("last_receive_no")


def dead_letters(handled: DataFrame) -> DataFrame:
    return handled.where("outcome IN ('SENT_TO_DLQ', 'MOVED_TO_DLQ')")


def get_redeliveries(
    handled: DataFrame, queue: RedeliveryPolicy = RedeliveryPolicy()
) -> DataFrame:
    """The messages to offer again, with the ``cause`` and the time when they become visible."""
    return handled.where("outcome IS NULL").withColumns(
        {
            "receive_count": col("receive_no"),
            "cause": expr("if(decision = 'TO_DLQ', 'dlq_send_failed', reason)"),
            "visible_at": expr(queue.time_of("receive_no + 1")),
        }
    )


def get_first_messages_for_new_keys(
    offered: DataFrame, stored: DataFrame, offered_at: str = "sent_at"
) -> DataFrame:
    """For each key that ``stored`` lacks, the offered message that came first."""
    firsts = first_per_key(offered, EVENT_KEY, [offered_at, "message_id"])
    return firsts.join(stored.select(*EVENT_KEY), EVENT_KEY, "left_anti")


def with_stored_flag(messages: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``stored``: whether the message is among ``claims``.

    The join is by message, not by event key, so a key that is sent over and over causes no skew.
    """
    winners = claims.selectExpr("message_id", "true AS stored")
    return messages.join(winners, "message_id", "left").fillna({"stored": False})


def outcome_counts() -> list[Column]:
    """Aggregates over receives. The last four add up to the first."""
    return [
        expr("count(decision) AS received"),
        expr("count_if(reason = 'malformed') AS unmarshal_errors"),
        expr("count_if(decision = 'ACK') AS processed"),
        expr("count_if(reason = 'store_retryable') AS retried"),
        expr("count_if(decision = 'TO_DLQ') AS sent_to_dlq"),
    ]


def _follow(
    judged: DataFrame, faults: DataFrame, queue: RedeliveryPolicy, receives: int
) -> DataFrame:
    done = "coalesce(receive_count, 0)" if "receive_count" in judged.columns else "0"
    first = f"{done} + 1"
    last = f"greatest({first}, least({done} + {receives}, {queue.max_receives}))"
    settling = (
        f"filter(sequence({first}, {last}), receive -> NOT {_redeliver('receive')})"
    )
    received = evaluate_once(
        judged.join(_group_faults_by_message(faults, queue), "message_id", "left"),
        first_receive_no=first,
        receive_no=f"coalesce(get({settling}, 0), {last})",
    )
    outcome = f"""CASE WHEN decision = 'ACK' THEN 'ACK'
                       WHEN NOT redeliver THEN 'SENT_TO_DLQ'
                       WHEN receive_no >= {queue.max_receives} THEN 'MOVED_TO_DLQ' END"""
    # The queue moves an exhausted message when it would next have become visible.
    settled_at = queue.time_of("receive_no + int(outcome = 'MOVED_TO_DLQ')")
    return (
        _with_decision(received)
        .withColumn("outcome", expr(outcome))
        .withColumn("settled_at", expr(settled_at))
    )


def _group_faults_by_message(faults: DataFrame, queue: RedeliveryPolicy) -> DataFrame:
    """Per message, the error of each receive's store write and dead-letter send, or null."""

    def errors(callee: str) -> Column:
        per_receive = (
            f"max(if(callee = '{callee}' AND receive_no = {no}, coalesce(error_code, ''), NULL))"
            for no in range(1, queue.max_receives + 1)
        )
        return expr(f"array({', '.join(per_receive)})")

    return faults.groupBy("message_id").agg(
        errors("STORE").alias("store_errors"), errors("DLQ").alias("dlq_errors")
    )


def _with_decision(receives: DataFrame) -> DataFrame:
    return receives.withColumns(
        {
            "reason": expr(_reason("receive_no")),
            "decision": expr(_decision("receive_no")),
            "redeliver": expr(_redeliver("receive_no")),
            "store_error": expr("get(store_errors, receive_no - 1)"),
            "dlq_error": expr("get(dlq_errors, receive_no - 1)"),
        }
    )


def _decision_rules(receive_no: str) -> list[tuple[str, str, str]]:
    """The decision table as (condition, reason, decision), in the order in which it applies."""
    store_error = f"get(store_errors, {receive_no} - 1)"
    return [
        ("verdict = 'malformed'", "malformed", "RETRY"),
        ("verdict = 'unknown_type'", "unknown_type", "TO_DLQ"),
        ("verdict = 'invalid'", "invalid", "TO_DLQ"),
        (is_retryable(store_error), "store_retryable", "RETRY"),
        (f"{store_error} IS NOT NULL", "store_fatal", "TO_DLQ"),
        ("event_id = ''", "empty_key", "TO_DLQ"),
        ("true", "accepted", "ACK"),
    ]


def _case_when(branches: list[tuple[str, str]]) -> str:
    return f"CASE {' '.join(f'WHEN {test} THEN {result}' for test, result in branches)} END"


def _reason(receive_no: str) -> str:
    return _case_when(
        [(test, f"'{reason}'") for test, reason, _ in _decision_rules(receive_no)]
    )


def _decision(receive_no: str) -> str:
    return _case_when(
        [(test, f"'{decision}'") for test, _, decision in _decision_rules(receive_no)]
    )


def _redeliver(receive_no: str) -> str:
    send_failed = f"get(dlq_errors, {receive_no} - 1) IS NOT NULL"
    again = {"ACK": "false", "RETRY": "true", "TO_DLQ": send_failed}
    return _case_when(
        [(test, again[decision]) for test, _, decision in _decision_rules(receive_no)]
    )
