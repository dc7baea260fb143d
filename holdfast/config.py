"""Everything that one source's jobs need, read from a TOML file. See ``holdfast.example.toml``."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from holdfast.models.boosting import FULL_GRID, BoostingParams, boosting_grid
from holdfast.settings import BillingRules, Settings, Source
from holdfast.sources.batches import CsvFormat


@dataclass(frozen=True)
class Paths:
    """Input and output paths, on any file system that Spark can access.

    Attributes:
        work: Root directory for datasets, training tables, models, reports and exports.
        factor_mapping: CSV file or Parquet table with the label, family and action for each feature origin.
    """

    work: str
    factor_mapping: str

    @property
    def datasets(self) -> str:
        return f"{self.work}/datasets"

    @property
    def training_tables(self) -> str:
        return f"{self.work}/training_tables"

    @property
    def models(self) -> str:
        return f"{self.work}/models"

    @property
    def reports(self) -> str:
        return f"{self.work}/reports"

    @property
    def exports(self) -> str:
        return f"{self.work}/exports"


@dataclass(frozen=True)
class Config:
    """Parsed configuration, with one attribute per TOML section. Only ``source`` and ``paths`` are required."""

    source: Source
    paths: Paths
    settings: Settings = Settings()
    billing: BillingRules = BillingRules()
    boosting: Sequence[BoostingParams] = FULL_GRID
    spreadsheet: CsvFormat = CsvFormat()
    extract_names: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, str] = field(default_factory=dict)


_SECTIONS = {
    "source": Source,
    "paths": Paths,
    "settings": Settings,
    "billing": BillingRules,
    "boosting": boosting_grid,
    "spreadsheet": CsvFormat,
    "extract_names": dict,
    "spark": dict,
}


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def load_config(path: str | Path) -> Config:
    """Load a configuration file, raising ``ValueError`` on unknown keys or missing required keys."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    unknown_sections = sorted(set(sections) - set(_SECTIONS))
    if unknown_sections:
        raise ValueError(f"{path} has unknown sections: {', '.join(unknown_sections)}")
    try:
        parsed_sections = {
            name: _SECTIONS[name](
                **{key: _lists_to_tuples(value) for key, value in section.items()}
            )
            for name, section in sections.items()
        }
        return Config(**parsed_sections)
    except TypeError as error:
        raise ValueError(f"{path} is not a valid configuration: {error}") from error
