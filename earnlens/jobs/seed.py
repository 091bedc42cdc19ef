"""Persist the live ratios of completed months in the seed history."""

from __future__ import annotations

from earnlens.jobs.inputs import RunInputs
from earnlens.operators.valuations import append_live
from earnlens.settings import Run
from earnlens.sources.exports import export_seed_csv
from earnlens.sources.landing import Landing


def roll_quotes_into_seed(landing: Landing, path: str, run: Run) -> str:
    """Export history extended with each completed month's last quote, and return the output path.

    A refresh only reads history and the current month's quote, so it would otherwise erase these
    ratios. Months already in the history are left unchanged.
    """
    inputs = RunInputs(landing, run)
    extended_df = append_live(
        inputs.history(), inputs.closing_quotes(), live_wins=False
    )
    return export_seed_csv(extended_df, path)
