"""Exceptions raised by loads. A failed load always leaves the published tables unchanged."""

from __future__ import annotations


class LoadError(Exception):
    """A load was aborted before it published anything."""


class BatchRefused(LoadError):
    """A batch was rejected for null keys, duplicate keys or oversized values."""


class BatchOutOfOrder(LoadError):
    """A batch is older than one already loaded into its dimension."""


class BrokenConstraint(LoadError):
    """A change would leave null keys, duplicate keys or orphan rows; the message says where."""

    def __init__(
        self,
        message: str,
        null_keys: int = 0,
        repeated_keys: int = 0,
        new_orphans: int = 0,
    ) -> None:
        super().__init__(message)
        self.null_keys = null_keys
        self.repeated_keys = repeated_keys
        self.new_orphans = new_orphans


class BrokenForeignKey(BrokenConstraint):
    """Keys are unique and non-null, but fact rows would reference missing dimension rows."""


class ConcurrentLoad(LoadError):
    """Another load committed first, so this one read a stale snapshot and must be retried."""
