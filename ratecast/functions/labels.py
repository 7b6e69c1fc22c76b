"""Classification labels derived from rate changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def up_or_down(change: Column) -> Column:
    """Return the annual label: 'up' for an increase, 'down' for a decrease or no change, null for null or NaN."""
    return F.when(~F.isnan(change), F.when(change > 0, "up").when(change <= 0, "down"))


def raise_hold_or_cut(change: Column) -> Column:
    """Return the meeting label ('raise', 'hold' or 'cut'), or null if the change is null or NaN."""
    return F.when(
        ~F.isnan(change),
        F.when(change > 0, "raise").when(change == 0, "hold").when(change < 0, "cut"),
    )
