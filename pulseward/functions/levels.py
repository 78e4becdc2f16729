"""Alert level expressions for the ward dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward import rules
from pulseward.functions import ColumnOrName, as_column

CRITICAL = "critical"
ELEVATED = "elevated"
NORMAL = "normal"


def alert_level(mean: ColumnOrName) -> Column:
    """Return the alert level for an unrounded mean heart rate. Low rates do not trigger an alert."""
    mean = as_column(mean)
    return (
        F.when(mean > rules.CRITICAL_THRESHOLD, CRITICAL)
        .when(mean > rules.ELEVATED_THRESHOLD, ELEVATED)
        .otherwise(NORMAL)
    )


def alert_summary_columns(
    count: ColumnOrName,
    rate_sum: ColumnOrName,
    names: tuple[str, str, str] = ("n", "avg_hr", "level"),
) -> list[Column]:
    """Return the count, mean and alert level columns for a series.

    An empty series has a mean of 0, so only the count indicates that data is missing.
    """
    mean = F.coalesce(F.try_divide(rate_sum, count), F.lit(0.0))
    n_readings = F.coalesce(count, F.lit(0)).cast("bigint")
    return [
        column.alias(name)
        for column, name in zip(
            (n_readings, mean, alert_level(mean)), names, strict=True
        )
    ]


def range_hours(label: ColumnOrName) -> Column:
    """Map a range label to a number of hours, falling back to the default for a null or unknown label."""
    hours_by_label = F.create_map(
        *(F.lit(item) for pair in rules.RANGE_HOURS.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(hours_by_label, as_column(label)),
        F.lit(rules.DEFAULT_RANGE_HOURS),
    )
