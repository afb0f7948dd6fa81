"""Exceptions that fail a job, and error messages for individual requests."""

# Error messages returned to the client when a request cannot be scored.
NO_LYRICS = "No lyrics provided"
MODEL_NOT_LOADED = "Failed to load model"
UNREADABLE_REQUEST = "Failed to make prediction"


class VersewoodError(Exception):
    """Base class for the errors that this library raises explicitly."""


class SourceError(VersewoodError):
    """An input is missing, is incomplete or lacks a required column."""


class TrainingDataError(VersewoodError):
    """The input data cannot be used for training."""


class ModelLoadError(VersewoodError):
    """A model is missing or incomplete."""

    def __init__(self, model: str, reason: str):
        super().__init__(f"{MODEL_NOT_LOADED} {model!r}: {reason}")
        self.reason = reason


class SizeLimitError(VersewoodError):
    """Data that must fit in a single process, such as a model's labels, is too large."""
