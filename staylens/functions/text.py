"""Text cleaning profiles and whitespace tokenisation.

Listing descriptions are cleaned by replacing or deleting punctuation, folding
case and splitting on runs of ASCII white space. Five profiles exist because
term frequency and document frequency deliberately clean text differently;
keeping them exact keeps keyword scores reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen punctuation characters every profile replaces or deletes:
# . - — – ! ? + / ' " “ \ = { } ~
BASE_PUNCTUATION = ".-—–!?+/'\"“\\={}~"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# ASCII white space as a byte-string split sees it: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE_CLASS = r"[ \t\n\r\x0B\f]"
SEPARATOR_PATTERN = r"[ \t\n\r\x0B\f]+"

# Unicode white space (the White_Space property), for the conventional profiles:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
UNICODE_SEPARATOR_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

# Each profile: characters replaced by one space, characters deleted, whether
# the two characters 's are replaced by a space (after the single characters),
# and how case is folded ("ascii" folds A-Z only, "unicode" folds all letters).
PROFILES = {
    # Terms of the document being described (term frequency side).
    "target": dict(spaces=BASE_PUNCTUATION + ",()*", delete="", apostrophe_s=False, fold="ascii"),
    # Listing corpus for document frequency.
    "listing_corpus": dict(spaces=BASE_PUNCTUATION, delete=",()*", apostrophe_s=False, fold="ascii"),
    # Neighbourhood corpus for document frequency.
    "neighbourhood_corpus": dict(spaces=BASE_PUNCTUATION + ",()*;", delete="", apostrophe_s=False, fold="ascii"),
    # Listing corpus for substring document frequency.
    "substring_listing": dict(spaces=".-+/={}", delete=",()*!", apostrophe_s=True, fold="unicode"),
    # Neighbourhood corpus for substring document frequency.
    "substring_neighbourhood": dict(spaces=",()*.-!+/={}", delete="", apostrophe_s=True, fold="unicode"),
    # One cleaning for both sides of the textbook TF-IDF (listings).
    "conventional": dict(spaces=BASE_PUNCTUATION + ",()*", delete="", apostrophe_s=False, fold="unicode"),
    # One cleaning for both sides of the textbook TF-IDF (neighbourhoods).
    "conventional_neighbourhood": dict(spaces=BASE_PUNCTUATION + ",()*;", delete="", apostrophe_s=False, fold="unicode"),
}


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def clean_text(text: Column, profile: str) -> Column:
    """Apply one cleaning profile to a string column; null stays null.

    Single characters are handled by one ``translate`` (replacements first,
    deletions last, so the shorter replacement string deletes them); ``'s`` is
    replaced afterwards, so deleting a character can join ``'`` and ``s``.
    """
    p = PROFILES[profile]
    spaces, delete = p["spaces"], p["delete"]
    if p["fold"] == "ascii" and not p["apostrophe_s"]:
        matching = spaces + ASCII_UPPER + delete
        replacement = " " * len(spaces) + ASCII_LOWER
        return F.translate(text, matching, replacement)
    out = F.translate(text, spaces + delete, " " * len(spaces))
    if p["apostrophe_s"]:
        out = F.replace(out, F.lit("'s"), F.lit(" "))
    if p["fold"] == "unicode":
        out = F.lower(out)
    else:
        out = fold_ascii(out)
    return out


def tokenize(text: Column, unicode_whitespace: bool = False) -> Column:
    """Split on runs of ASCII (or all Unicode) white space; no empty tokens.

    A null text gives an empty array.
    """
    separator = UNICODE_SEPARATOR_PATTERN if unicode_whitespace else SEPARATOR_PATTERN
    pieces = F.split(F.coalesce(text, F.lit("")), separator)
    # Leading or trailing white space leaves one empty piece at that end.
    return F.filter(pieces, lambda token: token != "")


def clean_tokens(text: Column, profile: str) -> Column:
    """Tokens of a description under a profile; a null description is empty.

    The conventional profiles split on Unicode white space, the others on
    ASCII white space only (a no-break space stays inside a token).
    """
    unicode_ws = profile.startswith("conventional")
    return tokenize(clean_text(F.coalesce(text, F.lit("")), profile), unicode_ws)
