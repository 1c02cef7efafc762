"""Job settings and their default values."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class RuleSettings:
    """Minimum values that trigger each fraud rule."""

    high_amount: float = 2200.0
    rapid_payments_1h: int = 6
    linked_accounts: int = 3
    geo_novelty: int = 1


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores for each action and for the high-priority band."""

    review: float = 0.25
    challenge: float = 0.45
    high_priority: float = 0.35


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters. `c` is the inverse L2 regularization strength."""

    c: float = 1.0
    max_iterations: int = 500


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops after `patience` consecutive trees with no validation improvement."""

    learning_rate: float = 0.07
    max_depth: int = 6
    max_trees: int = 200
    max_bins: int = 255
    min_leaf_rows: int = 20
    l2_penalty: float = 1.0
    held_back_percent: int = 10
    patience: int = 10

    def __post_init__(self):
        if not 2 <= self.max_bins <= 256:
            raise ValueError("max_bins must lie between 2 and 256")
        if self.max_depth < 1 or self.max_trees < 1:
            raise ValueError("max_depth and max_trees must be at least 1")


@dataclass(frozen=True)
class IsolationSettings:
    """Isolation forest hyperparameters. `contamination` is the fraction of training rows treated as outliers."""

    trees: int = 150
    rows_per_tree: int = 256
    contamination: float = 0.04


@dataclass(frozen=True)
class DriftSettings:
    """Bin count and drift threshold for the population stability index (PSI)."""

    bins: int = 10
    threshold: float = 0.20


@dataclass(frozen=True)
class Settings:
    """Top-level job settings. Events before `holdout_start` form the training split; the rest form the holdout."""

    holdout_start: date = date(2025, 10, 1)
    seed: int = 42
    protected_columns: tuple[str, ...] = ("age_band", "customer_segment")
    rules: RuleSettings = RuleSettings()
    thresholds: Thresholds = Thresholds()
    logistic: LogisticSettings = LogisticSettings()
    boosting: BoostingSettings = BoostingSettings()
    isolation: IsolationSettings = IsolationSettings()
    drift: DriftSettings = DriftSettings()

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML or JSON file, using defaults for omitted values."""
        parse = json.loads if path.endswith(".json") else tomllib.loads
        return cls.from_mapping(parse(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> Settings:
        """Return the defaults with `overrides` applied, using the same nesting as a settings file."""
        return _apply_overrides(cls(), overrides)

    def as_mapping(self) -> dict[str, Any]:
        """Return all settings as a dict in the JSON settings file format."""
        return json.loads(json.dumps(asdict(self), default=str))


DEFAULTS = Settings()


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {field.name for field in fields(section)}
    if unknown_keys:
        raise ValueError(
            f"{type(section).__name__} has no setting named {sorted(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current):
            value = _apply_overrides(current, value)
        elif isinstance(current, date):
            value = date.fromisoformat(str(value))
        elif isinstance(current, tuple):
            value = tuple(value)
        changes[name] = value
    return replace(section, **changes)
