"""Reports on the transactions in silver. A transaction with duplicate events is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct, to_date, trunc

from sluiceway.operators import banking
from sluiceway.operators.banking import (
    ACCOUNT_CREATED,
    CREDIT_ANALYSIS_APPROVED,
    TRANSACTION_AUTHORIZED,
)
from sluiceway.operators.keyed import first_per_key, lookup
from sluiceway.operators.ordered import running_sum, scan_in_order
from sluiceway.operators.reuse import materialize
from sluiceway.operators.temporal import as_of_join
from sluiceway.operators.totals import with_grand_total


def compute_daily_totals(silver: DataFrame) -> DataFrame:
    """Aggregate transactions by day and method, with daily subtotals and a grand total."""
    return with_grand_total(
        banking.get_transactions(silver).withColumn(
            "transaction_day", to_date("occurred_at")
        ),
        [["transaction_day", "method"], ["transaction_day"]],
        expr("count(account_id) AS transaction_count"),
        expr("count(DISTINCT account_id) AS accounts"),
        expr("sum(if(transaction_type = 'CREDIT', amount_cents, 0)) AS credit_cents"),
        expr("sum(if(transaction_type = 'DEBIT', amount_cents, 0)) AS debit_cents"),
    ).withColumn("net_cents", expr("credit_cents - debit_cents"))


def compute_running_balances(silver: DataFrame) -> DataFrame:
    """Compute the account's running balance and rolling 24-hour debit total at each transaction.

    The rolling total is a running sum of deltas: each debit is added when it occurs and subtracted
    24 hours later. Both deltas sort before any transaction rows with the same timestamp.
    """
    is_debit = "transaction_type = 'DEBIT'"
    deltas = (
        banking.get_transactions(silver)
        .withColumn(
            "debit_sign", expr(f"explode(if({is_debit}, array(1, 0, -1), array(0)))")
        )
        .selectExpr(
            "account_id",
            "if(debit_sign < 0, occurred_at + INTERVAL 24 HOURS, occurred_at) AS occurred_at",
            "debit_sign = 0 AS is_transaction",
            "id",
            f"if(debit_sign = 0, {banking.SIGNED_CENTS}, 0) AS signed_cents",
            "debit_sign * amount_cents AS debit_change",
        )
    )
    running_totals = scan_in_order(
        deltas,
        ["account_id"],
        ["occurred_at", "is_transaction", "id"],
        balance_cents=running_sum("signed_cents"),
        debit_cents_24h=running_sum("debit_change"),
    )
    return running_totals.where("is_transaction").select(
        "id",
        "account_id",
        "occurred_at",
        "signed_cents",
        "balance_cents",
        "debit_cents_24h",
    )


def find_duplicate_transactions(silver: DataFrame) -> DataFrame:
    """Find transactions published under multiple event ids and the amount they would overcount."""
    content_expr = (
        "struct(account_id, transaction_type, method, amount_cents, occurred_at)"
    )
    return (
        banking.get_transaction_events(silver)
        .groupBy(*banking.TRANSACTION_KEY)
        .agg(
            expr("count(*) AS event_count"),
            F.min(struct(*banking.TRANSACTION_EVENT_ORDER, "amount_cents")).alias(
                "first"
            ),
            expr("sum(amount_cents) AS announced_cents"),
            expr(f"min({content_expr}) != max({content_expr}) AS conflicting"),
        )
        .where("event_count > 1")
        .selectExpr(
            *banking.TRANSACTION_KEY,
            "event_count",
            "first.id AS first_id",
            "announced_cents - first.amount_cents AS surplus_cents",
            "conflicting",
        )
    )


def get_top_accounts(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top accounts by debit amount per client and month, with the client's total."""
    group_keys = ["client_id", "month_start"]
    account_debits = materialize(
        banking.get_transactions(silver)
        .where("transaction_type = 'DEBIT'")
        .groupBy(
            "client_id",
            trunc("occurred_at", "month").alias("month_start"),
            "account_id",
        )
        .agg(expr("sum(amount_cents) AS debit_cents"), expr("count(*) AS debits"))
    )
    # Spark also applies the rank limit before the shuffle, so large clients do not cause skew.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("debit_cents"), "account_id"
    )
    top_accounts = account_debits.withColumn(
        "place", row_number().over(rank_window)
    ).where(col("place") <= top_n)
    client_totals = account_debits.groupBy(*group_keys).agg(
        F.sum("debit_cents").alias("client_debit_cents")
    )
    return top_accounts.join(client_totals, group_keys).select(
        *group_keys,
        "place",
        "account_id",
        "debit_cents",
        "debits",
        "client_debit_cents",
    )


def compare_card_spend_to_limit(silver: DataFrame) -> DataFrame:
    """Compare each credit card purchase with the customer's card limit as of the purchase time."""
    events = materialize(
        banking.get_typed_events(
            silver,
            [TRANSACTION_AUTHORIZED, ACCOUNT_CREATED, CREDIT_ANALYSIS_APPROVED],
            [*banking.TRANSACTION_FIELDS, "customer_id", "product_type", "limit_cents"],
        )
    )
    purchases = banking.deduplicate_transactions(
        banking.filter_valid_transactions(events)
    ).where("transaction_type = 'DEBIT' AND method = 'CREDIT_CARD'")
    holder_events = banking.filter_account_holder_events(events).select(
        "account_id", "customer_id", "event_timestamp", "id"
    )
    account_owners = first_per_key(
        holder_events, ["account_id"], ["event_timestamp", "id"]
    )
    approvals = events.where(
        f"event_type = '{CREDIT_ANALYSIS_APPROVED}' "
        "AND product_type = 'CREDIT_CARD' AND limit_cents IS NOT NULL"
    ).withColumn(
        "approval", struct("event_timestamp", "id", "event_date", "limit_cents")
    )

    customer_purchases = lookup(
        purchases, account_owners.select("account_id", "customer_id"), ["account_id"]
    ).select("id", "customer_id", "amount_cents", "occurred_at")
    purchases_with_limits = as_of_join(
        customer_purchases,
        approvals,
        ["customer_id"],
        col("occurred_at"),
        col("event_date"),
        "approval",
    )
    return purchases_with_limits.selectExpr(
        "id",
        "customer_id",
        "amount_cents",
        "approval.event_date AS approved_at",
        "approval.limit_cents",
        "amount_cents > approval.limit_cents AS over_limit",
    )
