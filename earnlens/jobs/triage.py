"""Quarantine invalid quote responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earnlens.operators.quotes import EVIDENCE_COLUMNS, triage_responses
from earnlens.session import materialize
from earnlens.sources.reports import Reports


def triage(responses_df: DataFrame, reports: Reports) -> DataFrame:
    """Return each snapshot's outcome, and write rejected ones in full to `refused_responses`."""
    triaged_df = materialize(triage_responses(responses_df, keep_refused=True))
    reports.publish(
        {"refused_responses": triaged_df.filter("outcome != 'ok'").drop("entry_count")}
    )
    reports.warn_of("refused_responses", "quote responses were refused")
    return triaged_df.drop(*EVIDENCE_COLUMNS)
