"""Policies: platform-wide schemas applied in addition to each event type's contract."""

from __future__ import annotations

import copy
import json

from pyspark.sql import SparkSession

from sluiceway.contracts import compiler, keywords
from sluiceway.contracts.keywords import ContractError, Schema
from sluiceway.contracts.registry import Registry, require_supported_schema
from sluiceway.functions.sql import switch

# In a policy, ``{"$ref": CONTRACT_REF}`` refers to the contract for the message's event type.
CONTRACT_REF = "#/x-contract"

STANDARD_POLICIES = {
    "declared_only": {
        "x-owner": "intake",
        "allOf": [{"$ref": CONTRACT_REF}],
        "unevaluatedProperties": False,
        "unevaluatedItems": False,
    },
    "nothing_empty": {
        "$ref": "#node",
        "$defs": {
            "n": {
                "$anchor": "node",
                "not": {"enum": [None, "", [], {}]},
                "items": {"$ref": "#node"},
                "additionalProperties": {"$ref": "#/$defs/n"},
            }
        },
    },
}


def compile_policy(
    spark: SparkSession, name: str, policy: Schema, registry: Registry, document: str
) -> str:
    """Compile a policy to a SQL predicate on ``document`` for rows with a registered ``event_type``.

    Raises ``ContractError`` if the policy is invalid or has an unresolvable reference.
    """
    policy_json = json.dumps(policy)

    def compile_for(contract: Schema) -> str:
        schema = keywords.decode(policy_json)
        if isinstance(schema, dict):
            schema[CONTRACT_REF.removeprefix("#/")] = _rebase_refs(contract)
        require_supported_schema(spark, keywords.validate_schema(schema))
        return compiler.conforms(schema, document)

    try:
        generic_predicate = compile_for(True)
        if CONTRACT_REF not in policy_json:
            return generic_predicate
        by_type = {
            contract.event_type: compile_for(contract.schema) for contract in registry
        }
    except ContractError as error:
        raise ContractError(f"policy {name!r}: {error}") from error
    return switch("event_type", by_type, "false")


def _rebase_refs(contract: Schema) -> Schema:
    """Copy a contract, rewriting its references so they resolve once it is embedded in a policy."""
    rebased = copy.deepcopy(contract)
    ref_nodes = [node for node in keywords.iter_subschemas(rebased) if "$ref" in node]
    if ref_nodes:
        rebased["x-targets"] = [
            keywords.resolve_ref(rebased, node["$ref"]) for node in ref_nodes
        ]
    for index, node in enumerate(ref_nodes):
        node["$ref"] = f"{CONTRACT_REF}/x-targets/{index}"
    return rebased
