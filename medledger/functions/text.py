"""Text comparison rules.

Names, categories and usernames compare ignoring case and accents, as the
inventory database's default collation does, while white space still counts
('Acme', 'ACME' and 'Acmé' are equal; 'Acme ' is not). Spark's ICU-based
UNICODE_CI_AI collation gives exactly that, including letters such as 'ß'
(equal to 'ss') and 'ø' (equal to 'o') that plain accent stripping misses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation for case- and accent-insensitive comparison.
FOLD_COLLATION = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation.

    Equality, grouping and joins on the result follow the collation. Grouping on
    it plans as a sort aggregate, so callers first reduce rows by the exact text
    (a hash aggregate) and fold only the distinct spellings.
    """
    return F.collate(_col(c), FOLD_COLLATION)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts once, white space counts)."""
    return F.char_length(_col(c))
