"""Exceptions raised for expected job failures."""


class LakeError(Exception):
    """Base class for all lakeferry errors."""


class ContractError(LakeError):
    """A data contract cannot be parsed or fails validation."""


class SourceError(LakeError):
    """A source does not provide the data its contract declares."""


class StateError(LakeError):
    """Saved state exists but is unreadable. It is never treated as missing, which would trigger a full reload."""


class CommitError(LakeError):
    """Written data failed verification, or a concurrent writer committed first."""
