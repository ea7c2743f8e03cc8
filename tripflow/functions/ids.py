"""Trip id canonicalisation.

Trip ids arrive as free text. A UUID may be spelled in upper case, inside one
pair of braces, or without hyphens; all spellings of one UUID map to the lower
case 8-4-4-4-12 form. Text that is not a UUID spelling maps to null and never
matches another trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_HYPHENATED = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_HEX_PLAIN = "[0-9a-fA-F]{32}"

# Matches only at the very end of the text (Java's ``$`` also matches before a final newline).
END = r"(?![\s\S])"

# A UUID spelling: 32 hex digits, plain or hyphenated 8-4-4-4-12, optionally in braces.
UUID_SPELLING = rf"^(\{{({_HEX_HYPHENATED}|{_HEX_PLAIN})\}}|{_HEX_HYPHENATED}|{_HEX_PLAIN}){END}"


def is_uuid_spelling(raw: Column | str) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    return raw.rlike(UUID_SPELLING)


def canonical_trip_id(raw: Column | str) -> Column:
    """Lower-case hyphenated UUID text, or null when ``raw`` is not a UUID spelling."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    digits = F.lower(F.regexp_replace(raw, r"[{}\-]", ""))
    canonical = F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )
    return F.when(is_uuid_spelling(raw), canonical)
