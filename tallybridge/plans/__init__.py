"""Ready-made jobs and reports.

Each takes a session and its inputs (a directory of tables or a catalog), wires sources to operators
and returns a DataFrame. Jobs that write data also take ``output``; without it they use a scratch
directory that lasts as long as the application. Jobs that send requests take a dispatcher, ``courier``;
without it they do a dry run with a stub sender. A dry run needs its own output directory, because
a receipt log rejects a mix of dry-run and real requests.
"""

from __future__ import annotations

import logging
from datetime import date

from tallybridge.functions.periods import resolve_reporting_month

log = logging.getLogger(__name__)

DRY_RUN_DATE = date(2023, 5, 4)


def resolve_month(
    month: date | str | None, *destinations: object, run_date: date | None = None
) -> date:
    """Return the requested month, defaulting to the month before the run date.

    The run date defaults to today if ``destinations`` includes an output directory or a dispatcher. A dry
    run with neither persists nothing and uses a fixed date, so that it is reproducible on any day.
    Either default is logged.
    """
    resolved_month = resolve_reporting_month(
        month, run_date or (None if any(destinations) else DRY_RUN_DATE)
    )
    if month is None and run_date is None:
        reason = (
            "last month"
            if any(destinations)
            else "the month of all trials without an output folder or courier"
        )
        log.warning("No month was given, so %s is taken: %s", resolved_month, reason)
    return resolved_month
