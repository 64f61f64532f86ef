"""Queries on accounts, customers and credit decisions in the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans.inputs import DataFolder
from sluiceway.reports import customers as reports


def orphan_account_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that have transactions or cards but no creation event."""
    return reports.find_orphan_accounts(DataFolder(spark, data_dir).silver())


def account_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts with a card and a transaction within 30 days, by opening week."""
    return reports.build_activation_funnel(DataFolder(spark, data_dir).silver())


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer: accounts, cards, transaction totals and latest risk score."""
    return reports.build_customer_overview(DataFolder(spark, data_dir).silver())


def credit_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approved credit by product and 100-point risk score band."""
    return reports.summarize_risk_bands(DataFolder(spark, data_dir).silver())


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components linked by joint accounts."""
    return reports.group_linked_customers(DataFolder(spark, data_dir).silver())
