"""Event contracts: JSON Schemas stored as data and compiled into Spark SQL expressions."""

from sluiceway.contracts.keywords import ContractError
from sluiceway.contracts.registry import Contract, Registry

__all__ = ["Contract", "ContractError", "Registry"]
