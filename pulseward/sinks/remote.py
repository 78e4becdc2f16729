"""Builds remote stores for targets from their connection settings and credentials."""

import os
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from urllib.parse import urlencode

from pyspark.sql import SparkSession

from pulseward.functions import wire
from pulseward.sinks.http import Sender, http_sender
from pulseward.sinks.sql import HEART_RATE_DATA_LAYOUT, SENSOR_DATA_LAYOUT, JdbcTable
from pulseward.sinks.stores import HttpStore, SqlStore, Store

SQL_LAYOUTS = {"timescaledb": SENSOR_DATA_LAYOUT, "baseline": HEART_RATE_DATA_LAYOUT}
REMOTE_KINDS = ("influxdb", "victoriametrics", *SQL_LAYOUTS)


@dataclass(frozen=True)
class StoreSettings:
    """Connection settings for one target. `address` is a base URL or a JDBC URL. `repr` omits sensitive fields."""

    address: str = field(repr=False)
    bucket: str = "heart_rate"
    organization: str = ""
    table: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    token: str | None = field(default=None, repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)


def _expand_env_vars(value: str | dict) -> str | dict:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return Template(value).substitute(os.environ)


def load_settings(path: str) -> dict[str, StoreSettings]:
    """Load settings from a TOML file with one table per target, expanding `${NAME}` environment variables."""
    tables = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    return {
        target_name: StoreSettings(**values) for target_name, values in tables.items()
    }


@dataclass(frozen=True)
class StoreFactory:
    """Creates the store for a target. `http` and `sql` are injectable connection factories."""

    settings: Mapping[str, StoreSettings]
    http: Callable[[str, Mapping[str, str]], Sender] = http_sender
    sql: Callable[..., JdbcTable] = JdbcTable

    def _sender(self, settings: StoreSettings, path: str, auth_scheme: str) -> Sender:
        auth_headers = (
            {"Authorization": f"{auth_scheme} {settings.token}"}
            if settings.token
            else {}
        )
        return self.http(
            settings.address.rstrip("/") + path, {**settings.headers, **auth_headers}
        )

    def store(self, spark: SparkSession, name: str, kind: str) -> Store:
        """Create a store of one of the `REMOTE_KINDS`. Settings are looked up by `<kind>/<name>`, then by `name`."""
        if not (
            settings := self.settings.get(f"{kind}/{name}") or self.settings.get(name)
        ):
            raise ValueError(f"the settings lack the target {name!r}")
        if kind == "influxdb":
            query = urlencode(
                {
                    "org": settings.organization,
                    "bucket": settings.bucket,
                    "precision": "ns",
                }
            )
            send = self._sender(settings, f"/api/v2/write?{query}", "Token")
            return HttpStore(wire.format_point_line(escape_backslash=True), send)
        if kind == "victoriametrics":
            return HttpStore(
                wire.format_metric_line(),
                self._sender(settings, "/api/v1/import/prometheus", "Bearer"),
            )
        layout = SQL_LAYOUTS[kind]
        credentials = {
            key: value
            for key, value in {
                "user": settings.user,
                "password": settings.password,
            }.items()
            if value
        }
        return SqlStore(
            self.sql(
                spark,
                settings.table or layout.table,
                layout,
                settings.address,
                credentials,
            )
        )
