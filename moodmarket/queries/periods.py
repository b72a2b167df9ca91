"""Boundary dates the built-in queries use to split history into loads, or into training and holdout periods."""

from datetime import UTC, datetime

JUNE = datetime(2025, 6, 1, tzinfo=UTC)
JULY = datetime(2025, 7, 1, tzinfo=UTC)
AUGUST = datetime(2025, 8, 1, tzinfo=UTC)
MID_AUGUST = datetime(2025, 8, 15, tzinfo=UTC)
