"""Text expressions for missing values, tag parsing, tokenisation and name normalisation."""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"

# Placeholder for a missing tag list in cleaned tables.
UNKNOWN = "Unknown"

# Regex character range covering the common CJK unified ideographs.
_HAN = r"\u3400-\u9fff"


def is_missing(value: ColumnOrName) -> Column:
    """Check if a value of any type is null, empty or only spaces. Tabs and "NA" are not missing."""
    value = as_column(value)
    return value.isNull() | (F.trim(value.cast("string")) == "")


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the byte order mark that some editors put at the start of a file."""
    text = as_column(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only U+0020."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_spaces(text: ColumnOrName) -> Column:
    """Split on single spaces, keeping empty tokens."""
    return F.split(text, " ")


def extract_letter_runs(text: ColumnOrName) -> Column:
    """Extract all maximal runs of Unicode letters."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}++"), 0)


def terms(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase terms for text models. Null yields an empty array.

    Han script has no spaces between words, so it is split into overlapping character bigrams.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    words = F.regexp_extract_all(text, F.lit(rf"[\p{{L}}&&[^{_HAN}]]++"), 0)
    bigrams = F.regexp_extract_all(text, F.lit(f"(?=([{_HAN}]{{2}}))"), 1)
    return F.concat(words, bigrams)


def is_han(term: Column) -> Column:
    """Check whether a token from ``terms`` is in Han script."""
    return term.rlike(f"[{_HAN}]")


@dataclass(frozen=True)
class TagParser:
    """Parser for delimited tag lists such as ``"Drama / Crime/"``.

    Tokens are trimmed of spaces, or of all whitespace if ``all_white_space`` is set. Empty tokens
    and the ``placeholder`` do not count as tags. Case and Unicode form are not normalised.
    """

    delimiter: str = "/"
    placeholder: str = UNKNOWN
    all_white_space: bool = False

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1:
            raise ValueError(
                f"the delimiter must be one character, not {self.delimiter!r}"
            )

    def pieces(self, text: ColumnOrName) -> Column:
        """Return all trimmed tokens in order, including empty tokens and placeholders."""
        trim = strip_white_space if self.all_white_space else F.trim
        return F.transform(
            F.split(text, re.escape(self.delimiter)), lambda token: trim(token)
        )

    def is_tag(self, token: Column) -> Column:
        """Check that a token from ``pieces`` is neither empty nor the placeholder."""
        return ~token.isin("", self.placeholder)

    def mentions(self, text: ColumnOrName) -> Column:
        """Return tags in order, with duplicates. One regex match per tag keeps this in codegen."""
        sep = re.escape(self.delimiter)
        boundary_char = rf"[^{sep}\s]" if self.all_white_space else f"[^{sep} ]"
        tag_pattern = f"(?U){boundary_char}(?:[^{sep}]*{boundary_char})?"
        return F.array_remove(
            F.regexp_extract_all(text, F.lit(tag_pattern), 0), self.placeholder
        )

    def distinct(self, text: ColumnOrName) -> Column:
        """Return the distinct tags in order of first occurrence."""
        return F.array_distinct(self.mentions(text))

    def first(self, text: ColumnOrName) -> Column:
        """Return the first tag, or null if there is none."""
        return F.get(self.mentions(text), 0)


DEFAULT_TAG_PARSER = TagParser()
