"""The nine text cleaners. Each replaces all matches and preserves nulls."""

import operator
import string
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Cleaner = Callable[[Column], Column]

_WHITESPACE = r" \t\r\n"

# Listed explicitly because the JVM matches listed characters with one table lookup, whereas ranges
# go through a call chain that costs several times as much as all other cleaning combined.
_LETTERS_AND_DIGITS = string.ascii_letters + string.digits

ACCOUNT_NAME = f"[{_LETTERS_AND_DIGITS}_]+"


def strip_retweet_markers(text: Column) -> Column:
    """Replace each run of standalone ``RT`` or ``RT:`` markers with a space."""
    # The possessive quantifier prevents a stack overflow on thousands of consecutive markers.
    return F.regexp_replace(
        text, rf"(?:^|[{_WHITESPACE}])(?:RT:?(?:[{_WHITESPACE}]+|\z))++", " "
    )


def strip_html(text: Column) -> Column:
    """Replace each HTML tag and character entity with a space."""
    return F.regexp_replace(text, r"</?[A-Za-z!][^>]*+>|&#?[A-Za-z0-9]++;", " ")


def strip_urls(text: Column) -> Column:
    """Replace each ``http(s)://`` or ``www.`` URL, up to the next whitespace, with a space."""
    return F.regexp_replace(
        text, rf"(?i:https?://|(?:^|[{_WHITESPACE}])www\.)[^{_WHITESPACE}]+", " "
    )


def strip_mentions(text: Column) -> Column:
    """Replace each ``@name``, including an optional trailing colon, with a space."""
    return F.regexp_replace(text, f"@{ACCOUNT_NAME}:?", " ")


def strip_hashtags(text: Column) -> Column:
    """Replace each ``#tag``, in any Unicode script, with a space."""
    return F.regexp_replace(text, r"#[\p{L}\p{N}_]+", " ")


def tabs_to_spaces(text: Column) -> Column:
    """Replace each tab with a space."""
    return F.replace(text, F.lit("\t"), F.lit(" "))


def collapse_dots(text: Column) -> Column:
    """Collapse consecutive dots into one."""
    return F.regexp_replace(text, r"\.\.+", ".")


def keep_alphanumeric(text: Column, keep_dots: bool = True) -> Column:
    """Remove everything except ASCII letters, digits, spaces and, if ``keep_dots`` is set, dots."""
    allowed_chars = _LETTERS_AND_DIGITS + (" ." if keep_dots else " ")
    return F.regexp_replace(text, f"[^{allowed_chars}]", "")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(text, "  +", " "))


# Each of the three slowest cleaners is skipped if the text contains none of its trigger substrings.
# Earlier cleaners only replace matches with spaces, so checking the original text is sufficient.
_TRIGGER_SUBSTRINGS = {
    strip_retweet_markers: ["RT"],
    strip_html: [">", ";"],
    strip_urls: ["://", "w.", "W."],
}


def cleaning_steps(keep_dots: bool = True) -> list[Cleaner]:
    """Return the cleaners in the order they are applied."""
    return [
        strip_retweet_markers,
        strip_html,
        strip_urls,
        strip_mentions,
        strip_hashtags,
        tabs_to_spaces,
        collapse_dots,
        partial(keep_alphanumeric, keep_dots=keep_dots),
        collapse_spaces,
    ]


def clean(text: Column, keep_dots: bool = True) -> Column:
    """Apply all nine cleaners. Case is preserved, and the result may be empty."""
    cleaned = text
    for step in cleaning_steps(keep_dots):
        if step in _TRIGGER_SUBSTRINGS:
            has_trigger = reduce(
                operator.or_, map(text.contains, _TRIGGER_SUBSTRINGS[step])
            )
            cleaned = F.when(has_trigger, step(cleaned)).otherwise(cleaned)
        else:
            cleaned = step(cleaned)
    return cleaned


def normalize(text: Column, keep_dots: bool = True) -> Column:
    """Clean and lowercase text for tokenization into sentences, words and patterns."""
    return F.lower(clean(text, keep_dots))
