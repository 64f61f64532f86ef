"""Load contract files into the registry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from sluiceway.contracts.files import incomplete_files, upsert_contracts
from sluiceway.sources.registry_table import RegistryTable

logger = logging.getLogger(__name__)


def seed_registry(table: RegistryTable, files: DataFrame) -> list[Row]:
    """Upsert contracts by event type and return the files that did not load completely."""
    table.replace_all(upsert_contracts(table.read(), files))
    incomplete = incomplete_files(files).collect()
    for file in incomplete:
        logger.warning("%s stopped after %d entries: %s", *file)
    return incomplete
