"""Survivorship rules for choosing field values when merging a row into a stored record."""

from enum import Enum

from crisol.functions import sql


class Rule(Enum):
    """Strategy for merging an incoming field value with the stored value."""

    REPLACE = "replace"
    KEEP = "keep"
    FILL_GAP = "fill_gap"
    OVERRIDE_UNLESS_BLANK = "override_unless_blank"

    def survivor(self, old: str, new: str) -> str:
        """Build SQL that selects the surviving value from the stored and incoming expressions."""
        match self:
            case Rule.REPLACE:
                return new
            case Rule.KEEP:
                return old
            case Rule.FILL_GAP:
                return f"IF({sql.is_blank(old)}, {new}, {old})"
            case Rule.OVERRIDE_UNLESS_BLANK:
                return f"IF({sql.is_blank(new)}, {old}, {new})"
