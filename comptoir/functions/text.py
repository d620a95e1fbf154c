"""String and token functions with the semantics of JVM string methods."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters U+0000 to U+0020, which the JVM's String.trim removes at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def split_tokens(text: Column, delimiter: str = " ") -> Column:
    """Split at every ``delimiter``, one character, the way ``String.split`` does.

    Empty pieces before or between delimiters stay, trailing empty pieces are
    dropped; an empty string gives ``['']`` and a string made only of
    delimiters gives ``[]``.  Nothing else (tabs, carriage returns,
    punctuation) splits.
    """
    pattern = re.escape(delimiter)
    stripped = F.rtrim(text, F.lit(delimiter))
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def letter_words(text: Column) -> Column:
    """Longest runs of letters, in lower case, accents kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1)), F.lower)


def trimmed_length(text: Column) -> Column:
    """Code points left after removing U+0000..U+0020 at both ends."""
    return F.length(F.btrim(text, F.lit(CONTROL_AND_SPACE)))


def capitalize_first(text: Column) -> Column:
    """Upper-case the first character when its upper case is one character.

    ``'aB cD'`` gives ``'AB cD'``; ``'ßa'`` stays (its upper case is ``SS``).
    """
    head = F.upper(F.substring(text, 1, 1))
    return F.when(F.length(head) == 1,
                  F.concat(head, text.substr(F.lit(2), F.length(text)))).otherwise(text)


def contains_keyword(text: Column, keyword: str) -> Column:
    """Case-sensitive substring test."""
    return text.contains(keyword)


def composite_key(*parts: Column, separator: str = "|") -> Column:
    """Join the parts with ``separator``, skipping NULL parts."""
    return F.concat_ws(separator, *parts)


def path_segment_after(path: Column, marker: str) -> Column:
    """The path segment right after ``marker`` (``texts/`` -> folder name)."""
    return F.regexp_extract(path, re.escape(marker) + r"([^/]*)", 1)
