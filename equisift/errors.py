"""Exceptions that fail a job. Invalid values in individual rows become nulls and never raise."""


class EquisiftError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class SettingsError(EquisiftError, ValueError):
    """The run configuration is invalid."""


class InputError(EquisiftError):
    """A required input is missing, lacks a column or has a column of the wrong type."""


class EmptyUniverseError(EquisiftError):
    """Neither the company list nor the NSE listings contain any stocks to screen."""


class PublishError(EquisiftError):
    """A snapshot could not be written. The previous snapshot remains current."""
