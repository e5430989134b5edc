"""Equisift: a two-stage equity screen and its reporting jobs on Apache Spark."""

from equisift.config import ScreenConfig
from equisift.errors import (
    EmptyUniverseError,
    EquisiftError,
    InputError,
    PublishError,
    SettingsError,
)
from equisift.sources.inputs import Inputs, Source

__all__ = [
    "EmptyUniverseError",
    "EquisiftError",
    "InputError",
    "Inputs",
    "PublishError",
    "ScreenConfig",
    "SettingsError",
    "Source",
]
