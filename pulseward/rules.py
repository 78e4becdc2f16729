"""Clinical and operational thresholds that determine job results."""

from dataclasses import dataclass
from datetime import timedelta

# A mean heart rate strictly above these thresholds, in beats per minute, raises an alert.
ELEVATED_THRESHOLD = 100
CRITICAL_THRESHOLD = 120

# Trailing ranges offered by the ward dashboard, in hours. Unknown labels fall back to the default.
RANGE_HOURS = {"1h": 1, "2h": 2, "6h": 6, "12h": 12, "24h": 24}
DEFAULT_RANGE_HOURS = 1
MAX_RANGE = timedelta(hours=max(RANGE_HOURS.values()))

# The dashboard appends a real-time series to the historical one, so this span is double-counted in its mean.
REAL_TIME_SPAN = timedelta(minutes=1)
DASHBOARD_REFRESH_INTERVAL = timedelta(seconds=5)

# Fallback zone for beds outside every configured range.
OTHER_ZONE = "Other"

# Backup lookback window, also used as the retention period before readings are archived.
BACKUP_RANGE = timedelta(days=30)

# Cluster consumers and time-series store replicas, in order of precedence.
MASTER = "master"
FIRST_STANDBY = "standby1"
SECOND_STANDBY = "standby2"
STANDBYS = (FIRST_STANDBY, SECOND_STANDBY)
CONSUMERS = (MASTER, *STANDBYS)
REPLICAS = (MASTER, *STANDBYS)

# A consumer is considered alive for this long after a heartbeat (inclusive).
LIVENESS_TIMEOUT = timedelta(seconds=10)

# Defaults for clusters with missing settings.
DEFAULT_PROFILE = "live"
DEFAULT_ACTIVE_DB = "influxdb"

# Load-test run duration, and the fraction of expected messages a run must log to avoid being flagged as low.
RUN_SECONDS = 300
LOW_COMPLETENESS_THRESHOLD = 0.9


@dataclass(frozen=True)
class FailoverRule:
    """Timeouts that trigger failover when all listed consumers stop sending heartbeats. Both are exclusive."""

    name: str
    consumers: tuple[str, ...]
    after_beat: timedelta
    after_launch: timedelta


MASTER_SILENT_RULE = FailoverRule(
    "master_silent", (MASTER,), timedelta(seconds=15), timedelta(seconds=10)
)
ALL_SILENT_RULE = FailoverRule(
    "all_silent", (MASTER, FIRST_STANDBY), timedelta(seconds=10), timedelta(seconds=8)
)

# How long the second standby waits to try acquiring the lock after detecting that both other consumers timed out.
ESCALATION_DELAY = timedelta(seconds=8)


def parse_range_label(label: str | None) -> timedelta:
    """Convert a dashboard range label to its trailing window duration."""
    return timedelta(hours=RANGE_HOURS.get(label, DEFAULT_RANGE_HOURS))
