"""Column expressions shared by the jobs: money, ids, dates and lifecycle rules.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from storepulse.functions.dates import event_month, parse_iso_utc, week_start_sunday
from storepulse.functions.ids import event_id
from storepulse.functions.lifecycle import interval_days, revenue_type
from storepulse.functions.money import cents, money_amount

__all__ = [
    "cents", "event_id", "event_month", "interval_days", "money_amount", "parse_iso_utc",
    "revenue_type", "week_start_sunday",
]
