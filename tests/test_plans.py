"""Test that the physical plans of hot paths keep the optimizations they need at scale."""

import re
from types import SimpleNamespace

import pytest

from sluiceway.operators import changes
from sluiceway.operators.validation import validate_messages
from sluiceway.plans import contracts, store, transactions
from sluiceway.plans.inputs import DataFolder
from sluiceway.reports import customers
from sluiceway.session import get_shared_folder
from sluiceway.sources.workspace import Workspace
from tests.support import collect_sorted

FULL_JSON_PARSE_MARKER = "from_json(ArrayType(VariantType"


@pytest.fixture
def plan_of(capsys, settings):
    def explain(df):
        with settings({"spark.sql.debug.maxToStringFields": "1000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_validation_parses_once_in_the_jvm_without_join_or_shuffle(
    spark, realistic, plan_of
):
    data = DataFolder(spark, realistic.folder)
    validated_df = validate_messages(data.table("queue_messages"), data.registry())
    plan = plan_of(validated_df.where("verdict = 'valid'"))
    assert plan.count(FULL_JSON_PARSE_MARKER) == 1
    assert not re.search("Exchange|Join|Python|Arrow", plan)


def test_change_feed_compaction_parses_once_and_shuffles_once(
    spark, realistic, plan_of
):
    lines_df = DataFolder(spark, realistic.folder).table("change_lines")
    plan = plan_of(changes.compact_changes(changes.parse_lines(lines_df)))
    assert plan.count(FULL_JSON_PARSE_MARKER) == plan.count(") Exchange") == 1
    assert "partial_max_by" in plan and "ReadSchema: struct<line_text:string>" in plan


def test_verdict_deduplication_does_not_shuffle_message_bodies(
    spark, realistic, plan_of
):
    plan = plan_of(contracts.validate_payloads(spark, realistic.folder))
    (shuffle_input,) = re.findall(
        r"Input.*(?=\nArguments: hashpartitioning\(message_id)", plan
    )
    assert "body" not in shuffle_input and "sender_id" not in plan


def test_id_collision_report_prunes_payload_columns(spark, realistic, plan_of):
    plan = plan_of(store.composite_id_collisions(spark, realistic.folder))
    assert "StringContains(client_id,#)" in plan
    assert "payload" not in plan and "body" not in plan


def test_top_accounts_applies_window_group_limit_before_shuffle(
    spark, realistic, plan_of
):
    plan = plan_of(transactions.top_accounts_per_client(spark, realistic.folder))
    assert "row_number(), 3, Partial" in plan


def test_customer_overview_avoids_join_explosion_on_shared_accounts(spark, monkeypatch):
    num_customers = 10_000
    original_lookup = customers.lookup
    join_row_counts = []

    def lookup_spy(*args):
        joined_df = original_lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    silver_df = spark.range(4 * num_customers).selectExpr(
        "string(id) AS id",
        "'c' AS client_id",
        "0L AS event_timestamp",
        "now() AS event_date",
        "if(id % 4 < 2, 'ACCOUNT_CREATED', 'CARD_ISSUED') AS event_type",
        """to_json(struct(string(id % 2) AS account_id, string(id DIV 4) AS customer_id,
                          string(id DIV 4) AS card_id)) AS payload""",
    )
    monkeypatch.setattr(customers, "lookup", lookup_spy)
    assert (
        collect_sorted(
            customers.build_customer_overview(silver_df), "accounts", "cards"
        )
        == [(2, num_customers)] * num_customers
    )
    assert max(join_row_counts) <= 2 * num_customers


def test_scratch_workspace_uses_configured_shared_folder(spark):
    assert (
        get_shared_folder(spark).removeprefix("file://")
        in Workspace(spark, "scratch").root
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
