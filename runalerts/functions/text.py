"""Text expressions over task names, statements and error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the failure message keeps from an error text: ASCII letters, comma, space,
# dot and underscore. Everything else is removed.
MESSAGE_TEXT_REMOVED = r"[^a-zA-Z, ._]+"


def procedure_name(query_text: Column) -> Column:
    """Text after the last dot of a statement, arguments included.

    No dot gives the whole text; an empty result (trailing dot, empty text) or a NULL
    statement gives NULL. ``'CALL a.b.P();'`` -> ``'P();'``, ``'CALL a.P(1.5)'`` -> ``'5)'``.
    """
    return F.nullif(F.substring_index(query_text, ".", -1), F.lit(""))


def strip_quotes(text: Column) -> Column:
    """Remove every single quote (U+0027); other characters stay."""
    return F.replace(text, F.lit("'"), F.lit(""))


def message_text(text: Column) -> Column:
    """Keep only the characters a failure message may carry (see MESSAGE_TEXT_REMOVED)."""
    return F.regexp_replace(text, MESSAGE_TEXT_REMOVED, "")


def task_key(raw_name: Column) -> Column:
    """Mapping task name as the jobs match it: U+0020 spaces trimmed, then upper-cased.

    Tabs, carriage returns and inner spaces are kept, as the alert job keeps them.
    """
    return F.upper(F.trim(raw_name))


def loose_key(raw_name: Column) -> Column:
    """Name with all leading and trailing Unicode white space removed, upper-cased."""
    return F.upper(F.regexp_replace(raw_name, r"(?U)^\s+|\s+$", ""))


def team_of(raw_team: Column, named: tuple[str, ...], default: str) -> Column:
    """The named team on an exact match (case and spaces matter), else the default."""
    return F.when(raw_team.isin(*named), raw_team).otherwise(F.lit(default))
