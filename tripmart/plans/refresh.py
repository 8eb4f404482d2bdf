"""Entry points for refreshing a lake, with or without per-layer retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from tripmart import layout
from tripmart.plans import bronze, gold, silver
from tripmart.sources.lake import Lake

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
ALL_LAYERS = "all"
# Backoff delays before the first and second retries of a step.
RETRY_DELAYS_SECONDS = (10.0, 20.0)


def resolve_layers(layer: str | None) -> tuple[str, ...]:
    """Resolve a case-insensitive layer name to the layers to refresh. ``None`` selects all."""
    name = ALL_LAYERS if layer is None else layer.lower()
    if name == ALL_LAYERS:
        return LAYERS
    if name in LAYERS:
        return (name,)
    raise ValueError(
        f"Unknown layer {layer!r}; choose from {', '.join((*LAYERS, ALL_LAYERS))}"
    )


def refresh(
    lake: Lake, layer: str | None = None, clock: datetime | None = None
) -> None:
    """Rebuild one layer or all three, each from the data stored in its upstream layer.

    ``clock`` (default: now) sets the bronze run IDs and the row timestamps. The refresh stops at
    the first error and does not roll back anything already published.
    """
    layers = resolve_layers(layer)
    clock = clock or datetime.now(timezone.utc)
    if "bronze" in layers:
        for dataset in layout.DATASETS:
            lake.raw(dataset).check_names()
        for dataset in layout.DATASETS:
            bronze.ingest(lake, dataset, clock)
    if "silver" in layers:
        for job in silver.JOBS:
            job.publish(lake)
    if "gold" in layers:
        gold.publish_calendar(lake, clock)
        gold.publish_companies(lake, clock)
        gold.publish_fact(lake, clock)


def refresh_with_retries(
    lake: Lake,
    clock: datetime | None = None,
    waits: Sequence[float] = RETRY_DELAYS_SECONDS,
    run_step: Callable[[Lake, str, datetime], None] = refresh,
) -> None:
    """Refresh the layers in order, retrying a failed layer after each delay in ``waits`` (seconds).

    Completed layers are not rerun. All attempts share one ``clock``, so a retry completes the same
    bronze run. ``run_step`` may delegate each layer to another session or application.
    """
    clock = clock or datetime.now(timezone.utc)
    for layer in LAYERS:
        for delay in (*waits, None):
            try:
                run_step(lake, layer, clock)
                break
            except Exception as error:
                if delay is None:
                    raise
                log.warning(
                    "The %s step failed and is retried in %g s: %s", layer, delay, error
                )
                time.sleep(delay)
