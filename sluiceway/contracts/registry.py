"""Registry of active contracts, validated and compiled once at job startup."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from sluiceway.contracts import compiler, keywords, patterns
from sluiceway.contracts.keywords import ContractError, Schema
from sluiceway.functions import jsons
from sluiceway.functions.sql import is_in, let, switch

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Contract:
    """The schema that payloads of one event type must satisfy."""

    event_type: str
    schema_json: str
    schema: Schema

    @classmethod
    def parse(cls, spark: SparkSession, event_type: str, schema_json: str) -> Contract:
        """Parse a contract, raising ``ContractError`` if its schema is invalid or unsupported."""
        try:
            schema = keywords.parse_schema(schema_json)
            require_supported_schema(spark, schema)
        except ContractError as error:
            raise ContractError(f"contract {event_type!r}: {error}") from error
        return cls(event_type, schema_json, schema)

    @property
    def properties(self) -> dict[str, Schema]:
        """The top-level properties declared by the contract."""
        return (
            self.schema.get("properties", {}) if isinstance(self.schema, dict) else {}
        )


class Registry:
    """Contracts keyed by event type.

    The validation methods return SQL expressions over a row with an ``event_type`` column. Each
    contract is a branch of the expression, so validation needs neither a join nor a shuffle.
    Formats are treated as annotations unless ``assert_formats`` is set.
    """

    def __init__(self, contracts: Iterable[Contract], assert_formats: bool = False):
        self._contracts = {contract.event_type: contract for contract in contracts}
        self.assert_formats = assert_formats

    @classmethod
    def load(cls, contracts: DataFrame, assert_formats: bool = False) -> Registry:
        """Load all ``(event_type, schema_json)`` rows; any invalid contract fails the load."""
        rows = contracts.select("event_type", "schema_json").collect()
        logger.info("loading %d contracts", len(rows))
        return cls.parse(contracts.sparkSession, dict(rows), assert_formats)

    @classmethod
    def parse(
        cls,
        spark: SparkSession,
        schemas: Mapping[str, str],
        assert_formats: bool = False,
    ) -> Registry:
        """Validate and compile a mapping of event types to schema JSON."""
        return cls(
            (Contract.parse(spark, *entry) for entry in schemas.items()), assert_formats
        )

    def as_dict(self) -> dict[str, Any]:
        """Return the keyword arguments that ``parse`` needs to rebuild this registry."""
        schemas = {contract.event_type: contract.schema_json for contract in self}
        return {"schemas": schemas, "assert_formats": self.assert_formats}

    def __len__(self) -> int:
        return len(self._contracts)

    def __iter__(self) -> Iterator[Contract]:
        return (self._contracts[event_type] for event_type in self.event_types)

    @property
    def event_types(self) -> list[str]:
        return sorted(self._contracts)

    def verdict(self, document: str, json_text: str) -> str:
        """Classify a payload as ``malformed``, ``unknown_type``, ``invalid`` or ``valid``.

        ``document`` is the parsed form of ``json_text``.
        """
        by_type = {
            contract.event_type: compiler.conforms(
                contract.schema, document, self.assert_formats
            )
            for contract in self
        }
        is_valid = f"NOT {jsons.has_overflow(json_text)} AND {switch('event_type', by_type, 'false')}"
        status = f"if({is_valid}, 'valid', 'invalid')"
        is_known = is_in("event_type", by_type)
        return f"if({document} IS NULL, 'malformed', if({is_known}, {status}, 'unknown_type'))"

    def violations(self, document: str, json_text: str) -> str:
        """Build SQL that lists the distinct contract violations in a well-formed document.

        Consumers cannot decode a document with a numeric overflow, so in that case the overflow
        is the only violation reported.
        """
        by_type = {
            contract.event_type: compiler.violations(
                contract.schema, document, self.assert_formats
            )
            for contract in self
        }
        overflow = compiler.finding("''", "overflow")
        violations = switch("event_type", by_type, compiler.NO_FINDINGS)
        return f"if({jsons.has_overflow(json_text)}, {overflow}, array_distinct({violations}))"

    def first_violation(self, json_text: str) -> str:
        """Build SQL for the first violation in well-formed JSON, ordered by path and keyword."""
        return let(
            jsons.parse(json_text),
            lambda document: f"array_min({self.violations(document, json_text)})",
        )

    def bad_formats(self, document: str) -> str:
        """Build SQL that lists a document's date and date-time format violations."""
        by_type = {
            contract.event_type: compiler.bad_formats(contract.schema, document)
            for contract in self
        }
        return switch("event_type", by_type, compiler.NO_FINDINGS)


def require_supported_schema(spark: SparkSession, schema: Schema) -> None:
    """Raise ``ContractError`` if a valid schema contains an unsupported rule."""
    if unsupported := keywords.keywords_used(schema) & compiler.UNCHECKED_KEYWORDS:
        raise ContractError(f"cannot check {', '.join(sorted(unsupported))}")
    _validate_patterns(spark, schema)
    compiler.conforms(schema, "document")


def _validate_patterns(spark: SparkSession, schema: Schema) -> None:
    """Compile patterns on the JVM up front, so one that Spark rejects cannot fail a job mid-run."""
    for subschema in keywords.iter_subschemas(schema):
        value_patterns = [subschema["pattern"]] if "pattern" in subschema else []
        for pattern in [*value_patterns, *subschema.get("patternProperties", {})]:
            try:
                spark._jvm.java.util.regex.Pattern.compile(
                    patterns.parse(pattern).java()
                )
            except IllegalArgumentException as error:
                raise ContractError(f"cannot check the pattern {pattern!r}") from error
