"""Exceptions raised by lodgeflow jobs. Spark exceptions propagate unchanged."""


class LodgeflowError(Exception):
    """Base class of this library's errors."""


class EmptyCollectionError(LodgeflowError):
    """A required collection or table is empty."""


class CountMismatchError(LodgeflowError):
    """The row count read back does not match the number of rows written."""


class ConcurrentWriteError(LodgeflowError):
    """Another job committed to the same output while this one was writing."""


class LoadValidationError(LodgeflowError):
    """A load failed validation before the target was modified.

    ``reason`` is ``empty``, ``null_key``, ``repeated_key`` or ``target_is_source``.
    """

    def __init__(self, reason: str):
        super().__init__(f"load refused: {reason}")
        self.reason = reason
