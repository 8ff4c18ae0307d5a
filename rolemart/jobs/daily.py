"""Daily pipeline from the message log to the marts."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from rolemart.jobs.rebuild import rebuild_gold, rebuild_silver
from rolemart.sources.tables import GOLD_TABLES, Table
from rolemart.streaming.ingest import BronzeIngestion

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str):
        super().__init__(f"the {stage} stage failed; run the chain again to finish it")
        self.stage = stage


def run_daily(ingestion: BronzeIngestion, marts: Sequence[Table] = GOLD_TABLES) -> None:
    """Drain the message log into Bronze, then rebuild Silver, then Gold. Stages share data only through tables."""
    warehouse = ingestion.warehouse
    with _stage_context("bronze"):
        ingestion.drain()
    with _stage_context("silver"):
        rebuild_silver(warehouse, warehouse.read(ingestion.table))
    with _stage_context("gold"):
        rebuild_gold(warehouse, warehouse, marts)


@contextmanager
def _stage_context(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("the %s stage failed: %s", name, error)
        raise StageFailed(name) from error
    log.info("the %s stage took %.1f s", name, time.monotonic() - start_time)
