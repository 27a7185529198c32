"""Report parameters shared by the finance, trend and segment reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive date window and the two years compared by the e-mail trend.

    The default window ends on 30 December, one day before the last order
    day: the reports keep that established convention so figures stay
    comparable with earlier runs, unless a caller passes another window.
    """

    start: dt.date = dt.date(2023, 1, 1)
    end: dt.date = dt.date(2024, 12, 30)
    year_1: int = 2023
    year_2: int = 2024


DEFAULT_WINDOW = ReportWindow()
