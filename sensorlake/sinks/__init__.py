"""CSV snapshots of raw and clean readings."""

__all__ = []
