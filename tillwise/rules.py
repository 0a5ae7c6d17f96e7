"""Default business rules shared by the jobs."""

from datetime import date

COMPLETED = "completed"
RETURNED = "returned"
CANCELLED = "cancelled"
FINAL_STATUSES = (COMPLETED, RETURNED, CANCELLED)

# Recency is measured against a fixed date rather than the system clock, so results are reproducible.
AS_OF = date(2024, 12, 31)
FEEDS_AS_OF = date(2025, 3, 31)

# A buyer has churned once strictly more days than this have passed since their last order.
CHURN_DAYS = 180

# A churn probability strictly above this counts as high risk.
HIGH_RISK = 0.7

SEED = 42
