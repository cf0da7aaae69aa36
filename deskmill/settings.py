"""Model stage settings, their defaults and TOML loading (see config/model.toml)."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any


def read_toml(path: str | Path) -> dict[str, Any]:
    """Read a TOML file, returning its top-level entries plus a flattened ``table.key`` entry for each table value."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    tables = {name: table for name, table in config.items() if isinstance(table, dict)}
    return config | {
        f"{name}.{key}": value
        for name, table in tables.items()
        for key, value in table.items()
    }


def _parse_replica_count(value: str | int) -> int | None:
    """Parse the number of model replicas. Return None for "auto" or a non-positive value to let Spark decide."""
    return (
        None if str(value).strip().lower() == "auto" or int(value) <= 0 else int(value)
    )


# Maps each TOML key to its ModelSettings field and value parser.
_TOML_KEYS = {
    "model_source": ("model_source", str),
    "endpoint": ("endpoint", str),
    "engine_kwargs": ("engine_options", dict),
    "batch_size": ("batch_size", int),
    "concurrency": ("concurrency", _parse_replica_count),
    "save_points": ("save_points", int),
    "context_max_chars": ("context_max_chars", int),
    "quality.temperature": ("gate_temperature", float),
    "quality.max_tokens": ("gate_max_tokens", int),
    "quality.score_threshold": ("threshold", int),
    "quality.retired_systems": ("retired_systems", tuple),
    "qa.temperature": ("qa_temperature", float),
    "qa.max_tokens": ("qa_max_tokens", int),
    "docs.top_k": ("top_k", int),
    "docs.model": ("encoder_source", str),
}


@dataclass(frozen=True)
class ModelSettings:
    """Configuration for the model backend, inference requests and the quality gate threshold."""

    model_source: str = ""
    endpoint: str = ""
    engine_options: Mapping[str, Any] = field(default_factory=dict, hash=False)
    batch_size: int = 32
    concurrency: int | None = None
    save_points: int = 1
    context_max_chars: int = 12000
    gate_temperature: float = 0.0
    gate_max_tokens: int = 128
    threshold: int = 70
    retired_systems: tuple[str, ...] = ()
    qa_temperature: float = 0.1
    qa_max_tokens: int = 512
    top_k: int = 3
    encoder_source: str = ""

    def __post_init__(self) -> None:
        for name in (
            "batch_size",
            "save_points",
            "context_max_chars",
            "gate_max_tokens",
            "qa_max_tokens",
            "top_k",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1.")

    @classmethod
    def from_toml(cls, path: str | Path) -> ModelSettings:
        """Load settings from a TOML file, using defaults for missing keys."""
        config = read_toml(path)
        return cls(
            **{
                name: parse(config[key])
                for key, (name, parse) in _TOML_KEYS.items()
                if key in config
            }
        )


DEFAULT_SETTINGS = ModelSettings()
