"""Configuration for a planning run."""

import calendar
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class PlanMonth:
    """A calendar month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> "PlanMonth":
        """Parse a ``YYYY-MM`` string."""
        first_day = date.fromisoformat(f"{text}-01")
        return cls(first_day.year, first_day.month)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def key(self) -> str:
        """The month as ``YYYYMM``."""
        return f"{self.year:04d}{self.month:02d}"

    @property
    def dates(self) -> list[date]:
        """All dates in the month, in ascending order."""
        _, num_days = calendar.monthrange(self.year, self.month)
        return [date(self.year, self.month, day) for day in range(1, num_days + 1)]

    @property
    def span_label(self) -> str:
        """The date range label shown in office conditions, such as ``2026/5/1~2026/5/31``."""
        return "~".join(
            f"{day.year}/{day.month}/{day.day}"
            for day in (self.dates[0], self.dates[-1])
        )


@dataclass(frozen=True)
class PlanSettings:
    """The parameters of one planning run.

    Attributes:
        month: The month to plan.
        period_key: The benchmark period used for the targets. Defaults to the maximum key.
        office: A single office to plan. Defaults to all offices.
        condition_cost: Each office's budget in yen.
        contract_goal: Each office's contract goal. Defaults to the sum of its daily targets.
        entered_goals: Whether a goal or budget in ``office_conditions`` overrides the two settings above.
        entered_limits: Whether the daily limits and weekdays in ``office_conditions`` override the office limits.
    """

    month: PlanMonth = PlanMonth(2026, 5)
    period_key: str | None = None
    office: str | None = None
    condition_cost: int = 90_000_000
    contract_goal: int | None = None
    entered_goals: bool = False
    entered_limits: bool = False


DEFAULT_SETTINGS = PlanSettings()
