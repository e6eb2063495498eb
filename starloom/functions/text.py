"""Text normalization."""

from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Lowercase Latin letters that decompose into a base letter plus diacritics, and their base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if letter.islower() and normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(normalize("NFD", letter)[0] for letter in _ACCENTED)


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters: o'neil becomes O'Neil, 3rd becomes 3Rd.

    `initcap` splits words only on spaces, so it is used directly only for plain words.
    """
    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    capitalized = F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
    return F.when(text.rlike(r"\A[A-Za-z ]*\z"), F.initcap(text)).otherwise(capitalized)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if the result is empty."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def comparable(text: Column | str) -> Column:
    """Lowercase text and strip accents and non-alphanumerics, returning null if nothing remains."""
    unaccented = F.translate(F.lower(text), _ACCENTED, _UNACCENTED)
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), F.lit(""))
