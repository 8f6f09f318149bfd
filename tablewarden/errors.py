"""Exceptions raised by the library."""

from __future__ import annotations

from collections.abc import Mapping


class PermissionDenied(Exception):
    """The caller's roles and grants do not allow the read or write."""


class StoreError(Exception):
    """A table is missing, or a release cannot be published to its target location."""


class ConstraintViolation(Exception):
    """A change violates declared constraints. ``counts`` holds the number of violations per constraint."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        super().__init__(
            ", ".join(
                f"{constraint}: {count}"
                for constraint, count in sorted(self.counts.items())
            )
        )
