"""Text cleaning and normalization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.columns import ColumnLike, as_column

# The characters with Unicode's White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# The placeholder that exports write for a missing comment.
MISSING_COMMENT = "NaN"


def trimmed(text: ColumnLike) -> Column:
    # Pass the characters as bytes so that the SQL of a stored view stays plain ASCII.
    return F.btrim(text, F.lit(WHITE_SPACE.encode()).cast("string"))


def null_if_empty(text: ColumnLike) -> Column:
    return F.nullif(text, F.lit(""))


def unless_placeholder(comment: ColumnLike) -> Column:
    return F.nullif(comment, F.lit(MISSING_COMMENT))


def has_content(comment: ColumnLike) -> Column:
    """Return whether a comment is non-null, non-blank and not the placeholder."""
    return F.coalesce(trimmed(unless_placeholder(comment)) != "", F.lit(False))


def on_one_line(text: ColumnLike) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(" "))


def strip_accents(text: ColumnLike) -> Column:
    """Apply canonical decomposition (NFD) and drop all combining marks.

    Spark has no built-in function for this, but bundles the ICU library. ASCII text skips the call.
    """
    text = as_column(text)
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.char_length(text)
    return F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{M}", "")).otherwise(
        text
    )


def folded(text: ColumnLike) -> Column:
    """Trim, strip accents and lowercase, as used when comparing city names."""
    return F.lower(strip_accents(trimmed(text)))


def plain_words(text: ColumnLike) -> Column:
    """Lowercase, strip accents and keep only letters and digits, with one space between words."""
    return F.trim(
        F.regexp_replace(F.lower(strip_accents(text)), r"[^\p{L}\p{N}]+", " ")
    )


def normalize_state(text: ColumnLike) -> Column:
    return F.upper(trimmed(text))


def normalize_email(text: ColumnLike) -> Column:
    return F.lower(trimmed(text))


def normalize_personal_email(text: ColumnLike, placeholders: Iterable[str]) -> Column:
    """Return the normalized e-mail, or null if it is empty or a placeholder."""
    email = normalize_email(text)
    return F.when(
        ~email.isin(
            "",
            *(placeholder.strip(WHITE_SPACE).lower() for placeholder in placeholders)
        ),
        email,
    )


def padded_zip(prefix: ColumnLike) -> Column:
    """Restore the leading zeros of a zip prefix that was parsed as a number upstream."""
    prefix = as_column(prefix)
    return F.when(prefix.rlike(r"\A[0-9]{1,4}\z"), F.lpad(prefix, 5, "0")).otherwise(
        prefix
    )


def after_first_comma(text: ColumnLike) -> Column:
    """Return the rest of the line after the first comma, trimmed, or null if there is no comma."""
    comma_position = F.instr(text, ",")
    return F.when(
        comma_position > 0,
        trimmed(F.substring_index(F.substr(text, comma_position + 1), "\n", 1)),
    )
