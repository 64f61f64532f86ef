"""Reports on the accounts, customers and credit decisions in silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    trunc,
    xxhash64,
)

from sluiceway.operators import banking
from sluiceway.operators.banking import (
    ACCOUNT_CREATED,
    CARD_ISSUED,
    CREDIT_ANALYSIS_APPROVED,
    TRANSACTION_AUTHORIZED,
)
from sluiceway.operators.components import connected_components
from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import materialize

ACTIVATION_WINDOW = "INTERVAL 720 HOURS"


def find_orphan_accounts(silver: DataFrame) -> DataFrame:
    """Find accounts that have transactions or cards but no creation event."""
    return (
        _get_account_activity(silver)
        .groupBy("account_id")
        .agg(
            expr(
                f"count_if(event_type = '{TRANSACTION_AUTHORIZED}') AS transaction_events"
            ),
            expr(f"count_if(event_type = '{CARD_ISSUED}') AS card_events"),
            expr("count(DISTINCT client_id) AS client_count"),
            expr("min(event_date) AS first_seen"),
            expr("max(event_date) AS last_seen"),
            expr(f"bool_or(event_type = '{ACCOUNT_CREATED}') AS was_created"),
        )
        .where("NOT was_created")
        .drop("was_created")
    )


def build_activation_funnel(silver: DataFrame) -> DataFrame:
    """Count accounts with a card and a transaction within 30 days of opening, by weekly cohort."""

    def event_date_expr(event_type: str) -> str:
        return f"if(event_type = '{event_type}', event_date, NULL)"

    activity = materialize(
        _get_account_activity(silver).drop("id", "client_id", "event_timestamp")
    )
    openings = (
        activity.where(col("event_type") == ACCOUNT_CREATED)
        .groupBy("account_id")
        .agg(F.min("event_date").alias("opened_at"))
    )
    accounts = (
        lookup(activity, openings, ["account_id"], "inner")
        .where(
            f"event_date >= opened_at AND event_date < opened_at + {ACTIVATION_WINDOW}"
        )
        .groupBy("account_id", "opened_at")
        .agg(
            expr(f"min({event_date_expr(CARD_ISSUED)}) AS first_card"),
            expr(f"max({event_date_expr(TRANSACTION_AUTHORIZED)}) AS last_transaction"),
        )
    )
    return accounts.groupBy(trunc("opened_at", "week").alias("cohort_week")).agg(
        expr("count(*) AS accounts"),
        expr("count(first_card) AS with_card"),
        expr("count(last_transaction) AS with_transaction"),
        expr("count_if(last_transaction >= first_card) AS card_then_transaction"),
    )


def build_customer_overview(silver: DataFrame) -> DataFrame:
    """Return account and card counts, transaction totals and the latest risk score per customer.

    A joint account counts in full for each of its holders.
    """
    events = materialize(
        banking.get_typed_events(
            silver,
            [
                ACCOUNT_CREATED,
                TRANSACTION_AUTHORIZED,
                CARD_ISSUED,
                CREDIT_ANALYSIS_APPROVED,
            ],
            [*banking.TRANSACTION_FIELDS, "customer_id", "card_id", "risk_score"],
        )
    )
    # Include customers even if their account creation event has no account_id.
    holders = (
        events.where(f"event_type = '{ACCOUNT_CREATED}' AND customer_id IS NOT NULL")
        .select("customer_id", "account_id")
        .distinct()
    )
    transaction_totals = (
        banking.deduplicate_transactions(banking.filter_valid_transactions(events))
        .groupBy("account_id")
        .agg(
            expr("count(*) AS transaction_count"),
            expr(f"sum({banking.SIGNED_CENTS}) AS net_cents"),
        )
    )
    accounts = lookup(holders, transaction_totals, ["account_id"]).selectExpr(
        "* EXCEPT (account_id)", "int(account_id IS NOT NULL) AS accounts"
    )
    is_analysis = (
        f"event_type = '{CREDIT_ANALYSIS_APPROVED}' AND customer_id IS NOT NULL"
    )
    analyses = events.where(is_analysis).selectExpr(
        "customer_id",
        "1 AS analyses",
        "risk_score",
        "struct(event_timestamp, id) AS made",
    )

    sum_columns = ("accounts", "cards", "transaction_count", "net_cents", "analyses")
    return (
        accounts.unionByName(_count_cards(holders, events), allowMissingColumns=True)
        .unionByName(analyses, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns),
            expr("max_by(risk_score, made) AS risk_score"),
        )
    )


def summarize_risk_bands(silver: DataFrame) -> DataFrame:
    """Summarize approved credit per product and 100-point risk band; the top band includes 1000."""
    fields = ["product_type", "customer_id", "approved_limit", "risk_score"]
    return (
        banking.get_typed_events(silver, [CREDIT_ANALYSIS_APPROVED], fields)
        .dropna(subset=fields)
        .groupBy(
            "product_type",
            expr("least(risk_score - risk_score % 100, 900) AS band_start"),
        )
        .agg(
            expr("count(*) AS analyses"),
            expr("count(DISTINCT customer_id) AS customers"),
            expr("sum(approved_limit) AS total_limit"),
            expr("avg(approved_limit) AS mean_limit"),
            expr("max(approved_limit) AS max_limit"),
        )
    )


def group_linked_customers(silver: DataFrame) -> DataFrame:
    """Group customers into connected components linked by joint accounts."""
    created = banking.get_typed_events(
        silver, [ACCOUNT_CREATED], ["account_id", "customer_id"]
    )
    links = materialize(
        banking.filter_account_holder_events(created)
        .select("account_id", "customer_id")
        .distinct()
    )
    # Linking each holder to the account's lowest customer_id connects them with one edge each.
    first_holders = links.groupBy("account_id").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = materialize(
        lookup(links, first_holders, ["account_id"])
        .groupBy(
            col("customer_id").alias("source"), col("first_holder").alias("target")
        )
        .agg(expr("count_if(customer_id = first_holder) AS accounts_led"))
    )
    labels = connected_components(edges).withColumnRenamed("node", "customer_id")
    customers = materialize(
        edges.groupBy(col("source").alias("customer_id"))
        .agg(F.sum("accounts_led").alias("accounts_led"))
        .join(labels, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    groups = customers.groupBy("component").agg(
        expr("min(customer_id) AS group_id"),
        expr("count(*) AS group_customers"),
        expr("sum(accounts_led) AS group_accounts"),
    )
    return lookup(customers, groups, ["component"]).select(
        "customer_id", "group_id", "group_customers", "group_accounts"
    )


def _get_account_activity(silver: DataFrame) -> DataFrame:
    event_types = [ACCOUNT_CREATED, TRANSACTION_AUTHORIZED, CARD_ISSUED]
    return banking.get_typed_events(silver, event_types, ["account_id"]).where(
        "account_id IS NOT NULL"
    )


def _count_cards(holders: DataFrame, events: DataFrame) -> DataFrame:
    """Return partial ``cards`` counts that sum to each customer's distinct card count.

    Single-account cards are counted per account. Cards shared by several accounts could be
    double-counted for a customer, so they are counted once per set of such accounts held.
    """
    issued = events.where(col("event_type") == CARD_ISSUED).select(
        "account_id", "card_id"
    )
    cards = _with_account_sets(issued.dropna().distinct(), "card_id")
    card_classes = materialize(
        cards.groupBy(
            "account_id", expr("if(accounts > 1, account_set, NULL) AS card_class")
        ).agg(count("*").alias("cards"))
    )
    per_account = card_classes.groupBy("account_id").agg(
        expr("sum(if(card_class IS NULL, cards, 0)) AS sole"),
        expr("sum(if(card_class IS NULL, 0, cards)) AS shared"),
    )
    holdings = materialize(lookup(holders, per_account, ["account_id"], "inner"))
    shared_holdings = materialize(
        _with_account_sets(holdings.where("shared > 0"), "customer_id")
    )
    per_set = _count_shared_cards(
        shared_holdings, card_classes.where("card_class IS NOT NULL")
    )
    customers = shared_holdings.select("customer_id", "account_set").distinct()
    shared_counts = lookup(customers, per_set, ["account_set"]).drop("account_set")
    return holdings.selectExpr("customer_id", "sole AS cards").unionByName(
        shared_counts
    )


def _with_account_sets(links: DataFrame, owner_key: str) -> DataFrame:
    """Add each owner's ``accounts`` count and ``account_set``, a 128-bit hash of those accounts."""
    hashes = (bit_xor(xxhash64(lit(seed), "account_id")).alias(seed) for seed in "ab")
    per_owner = links.groupBy(owner_key).agg(count("*").alias("accounts"), *hashes)
    fingerprints = per_owner.selectExpr(
        owner_key, "accounts", "concat_ws(' ', a, b) AS account_set"
    )
    return lookup(links, fingerprints, [owner_key])


def _count_shared_cards(
    shared_holdings: DataFrame, card_classes: DataFrame
) -> DataFrame:
    """Count distinct shared ``cards`` per ``account_set`` by joining card classes, not cards.

    The account with the most shared cards in each set contributes its precomputed count, so the
    cards of a very large joint account do not fan out to every set that includes it.
    """
    members = shared_holdings.select("account_set", "account_id", "shared").distinct()
    largest = members.groupBy("account_set").agg(
        expr("max(shared) AS cards"),
        expr("max_by(account_id, struct(shared, account_id)) AS largest"),
    )
    others = lookup(members, largest.drop("cards"), ["account_set"]).where(
        "account_id != largest"
    )
    candidates = lookup(others, card_classes, ["account_id"], "inner").selectExpr(
        "account_set", "card_class", "cards", "largest AS account_id"
    )
    uncounted = lookup(
        candidates, card_classes, ["account_id", "card_class"], "left_anti"
    ).distinct()
    combined = largest.unionByName(uncounted, allowMissingColumns=True)
    return combined.groupBy("account_set").agg(F.sum("cards").alias("cards"))
