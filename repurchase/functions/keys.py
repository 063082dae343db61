"""Customer-key cleaning.

The source systems spell one UUID in several ways: upper or lower case, with or
without hyphens, in braces, behind a ``urn:uuid:`` prefix, padded with spaces.
The canonical key strips surrounding white space, a leading ``urn:uuid:`` in
any case, braces and hyphens, lower-cases the rest and, when exactly 32 hex
digits remain, writes them 8-4-4-4-12 with hyphens. Anything else is invalid.

The expressions avoid regular expressions on the hot path: trimming,
``translate`` and fixed-position substrings are plain string operations in
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Surrounding white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"
_URN_PREFIX = "urn:uuid:"
_HEX_DIGITS = "0123456789abcdef"


def key_digits(raw: Column) -> Column:
    """The key reduced to its digits: lower case, no spaces, prefix, braces or hyphens."""
    text = F.btrim(raw, F.lit(_WHITE_SPACE))
    prefixed = F.lower(F.substring(text, 1, len(_URN_PREFIX))) == _URN_PREFIX
    text = F.when(prefixed, F.substring(text, F.lit(len(_URN_PREFIX) + 1), F.length(text))).otherwise(text)
    return F.lower(F.translate(text, "{}-", ""))


def digits_are_valid(digits: Column) -> Column:
    """True for exactly 32 lower-case hex digits; false for null and everything else."""
    only_hex = F.translate(digits, _HEX_DIGITS, "") == ""
    return F.coalesce((F.length(digits) == 32) & only_hex, F.lit(False))


def is_valid_key(raw: Column) -> Column:
    """True when the raw text spells a UUID; false for null and everything else."""
    return digits_are_valid(key_digits(raw))


def format_uuid(digits: Column) -> Column:
    """32 hex digits written 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )


def canonical_from_digits(digits: Column) -> Column:
    """The canonical key from reduced digits, or null when they are not a UUID."""
    return F.when(digits_are_valid(digits), format_uuid(digits))


def checked_from_digits(digits: Column, raw: Column) -> Column:
    """The canonical key from reduced digits; evaluating it on an invalid key fails the job."""
    return F.when(digits_are_valid(digits), format_uuid(digits)).otherwise(
        F.raise_error(F.concat(F.lit("invalid customer key: "), F.coalesce(raw, F.lit("<null>"))))
    )


def canonical_key(raw: Column) -> Column:
    """The canonical key, or null when the raw text is not a UUID."""
    return canonical_from_digits(key_digits(raw))


def checked_key(raw: Column) -> Column:
    """The canonical key; evaluating it on an invalid key fails the job."""
    return checked_from_digits(key_digits(raw), raw)


def with_canonical_key(df: DataFrame, column: str = "contact_key", validate: bool = True) -> DataFrame:
    """Replace ``column`` by its canonical form, reducing each key to digits once.

    The digits are computed in their own projection so the canonical form and
    its validity check share them instead of recomputing the string cleaning.
    """
    staged = df.withColumn("__key_digits", key_digits(F.col(column)))
    key = (
        checked_from_digits(F.col("__key_digits"), F.col(column))
        if validate
        else canonical_from_digits(F.col("__key_digits"))
    )
    return staged.withColumn(column, key).drop("__key_digits")
