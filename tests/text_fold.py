"""A Python stand-in for the case- and accent-insensitive comparison, for the
letters that occur in the test tables: decompose, drop combining marks, fold
case, and map the few letters that have no decomposition."""

import unicodedata

_NO_DECOMPOSITION = str.maketrans({"ø": "o", "Ø": "o", "ł": "l", "Ł": "l", "ß": "ss"})


def fold(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFKD", s.translate(_NO_DECOMPOSITION))
    return "".join(ch for ch in d if not unicodedata.combining(ch)).casefold()
