"""Plans for the transactions in silver. Duplicate transactions are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs.typed_tables import build_transactions
from sluiceway.plans.inputs import DataFolder
from sluiceway.reports import transactions as reports
from sluiceway.sources.workspace import Workspace


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed transaction table with amounts in cents and duplicates flagged."""
    silver = DataFolder(spark, data_dir).silver()
    workspace = Workspace(spark, "transactions")
    return build_transactions(
        silver, workspace.path("typed"), workspace.path("quarantine")
    )


def daily_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction totals per day and method, with daily subtotals and a grand total."""
    return reports.compute_daily_totals(DataFolder(spark, data_dir).silver())


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's running balance and trailing 24-hour debits."""
    return reports.compute_running_balances(DataFolder(spark, data_dir).silver())


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with multiple event ids and the amount they would double-count."""
    return reports.find_duplicate_transactions(DataFolder(spark, data_dir).silver())


def top_accounts_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three accounts by debits for each client and month."""
    return reports.get_top_accounts(DataFolder(spark, data_dir).silver())


def card_spend_against_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit card purchase with the customer's card limit as of the purchase time."""
    return reports.compare_card_spend_to_limit(DataFolder(spark, data_dir).silver())
