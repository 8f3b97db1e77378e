"""String, document and identity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags: i = ignore case, d = only '\n' ends a line, U = Unicode classes
# (so \s and \S follow Unicode white space, as in the documented definitions).
IMAGE_PATTERN = r"(?idU)!\[.*?\]\(.*?\)|<img\s"
DEMO_LINK_PATTERN = r"(?idU)https?://\S+demo|demo\s+\S*https?://"

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Stripped text, or null when the value is null, empty or only white space."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def author_identity(login: Column, email: Column, name: Column) -> Column:
    """First non-blank of login, email and author name, lower-cased and prefixed by its kind.

    ``' Ann '`` and ``'ann'`` as logins are one identity; login ``ann`` and name
    ``ann`` are two. Null when all three are blank.
    """
    return F.coalesce(
        F.concat(F.lit("login:"), F.lower(blank_to_null(login))),
        F.concat(F.lit("email:"), F.lower(blank_to_null(email))),
        F.concat(F.lit("name:"), F.lower(blank_to_null(name))),
    )


def decode_base64_text(content: Column) -> Column:
    """Base64 (white space ignored) decoded to UTF-8 text; null when missing or invalid.

    Invalid UTF-8 sequences become U+FFFD. Input whose length is not a multiple
    of four is rejected as badly padded.
    """
    packed = F.regexp_replace(content, r"\s", "")
    binary = F.when(F.length(packed) % 4 == 0, F.try_to_binary(packed, F.lit("base64")))
    return F.make_valid_utf8(binary.cast("string"))


def document_signals(text: Column, prefix: str = "", suffix: str = "") -> list[Column]:
    """Presence, length in code points, image flag and demo-link flag of a document.

    A missing document (null text) gives ``(false, 0, false, false)``.
    """
    length = F.coalesce(F.length(text), F.lit(0)).cast("bigint")
    return [
        (length > 0).alias(f"has_{prefix}readme{suffix}"),
        length.alias(f"{prefix}readme_len{suffix}"),
        F.coalesce(text.rlike(IMAGE_PATTERN), F.lit(False)).alias(f"{prefix}readme_has_image{suffix}"),
        F.coalesce(text.rlike(DEMO_LINK_PATTERN), F.lit(False)).alias(f"{prefix}readme_has_demo_url{suffix}"),
    ]


def word_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(runs, F.lower)  # lower-casing first could split a run: some capitals become two characters
