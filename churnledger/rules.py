"""Business rules shared by all jobs: time windows, the late-payment threshold, model inputs and labels."""

from dataclasses import dataclass
from datetime import date, timedelta

# Random seed for all splits, shuffles, model training and synthetic usage data.
SEED = 42

# The numeric columns of a usage row.
USAGE_METRICS = ("data_usage_mb", "voice_minutes", "sms_count", "days_to_pay")

# Model inputs in training DataFrame column order: snapshot features, then customer attributes.
FEATURES = (
    "avg_data_usage_mb_30d",
    "avg_voice_minutes_30d",
    "billing_events_90d",
    "avg_days_to_pay_90d",
    "late_payment_count_90d",
)
NUMERIC_ATTRIBUTES = ("tenure", "monthly_charges", "total_charges", "senior_citizen")
NUMERIC_INPUTS = (*FEATURES, *NUMERIC_ATTRIBUTES)
CATEGORICAL_INPUTS = ("contract", "payment_method")
INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)

# Label column names for the two prediction targets.
CHURN_LABEL = "churn_label"
LATE_PAYMENT_LABEL = "late_payment_label"
LABELS = (CHURN_LABEL, LATE_PAYMENT_LABEL)
SCORE_COLUMNS = {CHURN_LABEL: "churn_score", LATE_PAYMENT_LABEL: "late_score"}


@dataclass(frozen=True)
class Rules:
    """Window lengths relative to an as-of date T, and the payment delay above which a bill is late.

    By default, usage averages cover T-29 to T (30 days), billing metrics cover T-90 to T
    (91 days), and the late-payment label covers T+1 to T+30. Column names keep their
    ``_30d`` and ``_90d`` suffixes regardless of the configured lengths.
    """

    usage_days: int = 30
    lookback_days: int = 90
    horizon_days: int = 30
    late_after_days: float = 14

    def __post_init__(self) -> None:
        if not 1 <= self.usage_days <= self.lookback_days + 1:
            raise ValueError(
                "the usage window must hold at least one day and fit inside the look-back"
            )
        if self.horizon_days < 0:
            raise ValueError("the label horizon cannot be negative")

    def usage_start(self, as_of: date) -> date:
        return as_of - timedelta(days=self.usage_days - 1)

    def lookback_start(self, as_of: date) -> date:
        return as_of - timedelta(days=self.lookback_days)

    def horizon_start(self, as_of: date) -> date:
        return as_of + timedelta(days=1)

    def horizon_end(self, as_of: date) -> date:
        return as_of + timedelta(days=self.horizon_days)


DEFAULT_RULES = Rules()


def date_range(start: date, end: date, step_days: int = 1) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, in steps of ``step_days``."""
    return [
        start + timedelta(days=offset)
        for offset in range(0, (end - start).days + 1, step_days)
    ]
