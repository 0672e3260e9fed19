"""Settings for the training and scoring jobs."""

import tomllib
from dataclasses import dataclass, field, replace
from pathlib import Path

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT


@dataclass(frozen=True)
class Settings:
    """Deployment-level configuration. Per-run overrides take precedence."""

    log_path: str | None = None
    model_folder: str | None = None
    feature_count: int = DEFAULT_FEATURE_COUNT
    partitions: int | None = None
    strict: bool = False
    spark_options: dict[str, str] = field(default_factory=dict)
    for_scoring: bool = True

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file whose keys match the field names."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def overridden(self, **overrides) -> "Settings":
        """Return a copy with the overrides applied, ignoring ``None`` values."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def required(self, name: str) -> str:
        """Return a required setting, raising ``ValueError`` if it is not set."""
        if (value := getattr(self, name)) is None:
            raise ValueError(f"{name} is neither given nor configured")
        return value
