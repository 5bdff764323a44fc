"""Text cleaning, tokenizing and corpus-date expressions.

Every function returns a Column built from Spark's own string functions,
so cleaning runs inside whole-stage code generation with no Python worker.
Whitespace is the ASCII set (space, tab, newline, vertical tab, form feed,
carriage return) and word characters are ASCII letters, digits and '_'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (StopWordsRemover, "english"), in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't "
    "didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split(" ")

WS = "[ \\t\\n\\x0B\\f\\r]"
NOT_WORD = "[^A-Za-z0-9_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _chain(c: Column, patterns: list[str]) -> Column:
    for p in patterns:
        c = F.regexp_replace(c, p, " ")
    return c


def _finish(c: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(c, WS + "+", " ")))


def clean_words(c) -> Column:
    """Speech text to lower-case words: tags and punctuation out, colons kept."""
    c = _chain(_col(c), ["[\\t\\n]", "<p>|</p>", "[-.,!()\"'?;]"])
    return _finish(c)


def clean_sentences(c) -> Column:
    """As :func:`clean_words`, but periods stay (sentence ends) and colons go."""
    c = _chain(_col(c), ["[\\t\\n]", "<p>|</p>", "[-,!()\"'?;:]"])
    return _finish(c)


def clean_posting(c) -> Column:
    """Posting text: punctuation and every non-word run become one space."""
    c = _chain(_col(c), ["[-.,!()\"'?;]", NOT_WORD + "+"])
    return _finish(c)


def clean_tweet(c) -> Column:
    """Tweet text with bracketed tags, links, markup, numbers, mentions and symbols removed.

    Each match becomes one space, in order; inner spaces are not collapsed.
    """
    patterns = [
        "\\[[^\\]\\n]*\\]",
        "https?://[^ \\t\\n\\x0B\\f\\r]+|www\\.[^ \\t\\n\\x0B\\f\\r]+",
        "<[^>\\n]*>+",
        "\\n",
        "[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*",
        "@[A-Za-z0-9]+",
        "#",
        NOT_WORD,
    ]
    return F.lower(F.trim(_chain(_col(c), patterns)))


def split_tokens(c) -> Column:
    """Split on single spaces and drop empty tokens; null text gives []."""
    return F.filter(F.split(F.coalesce(_col(c), F.lit("")), " "), lambda t: t != "")


def remove_stop_words(tokens, words: list[str] | None = None) -> Column:
    """Drop stop words, ignoring case; order and duplicates are kept."""
    words = [w.lower() for w in (words or ENGLISH_STOP_WORDS)]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def content_tokens(c) -> Column:
    """Tokens of already-cleaned text with the English stop words removed."""
    return remove_stop_words(split_tokens(c))


def year_from_path(c) -> Column:
    """The four digits just before a final '.txt', as an int; else null."""
    y = F.regexp_extract(_col(c), "([0-9]{4})\\.txt$", 1)
    return F.when(y != "", y.cast("int"))


def period_start(year, start: int = 2009, width: int = 4) -> Column:
    """First year of the fixed-width period holding ``year``."""
    y = _col(year)
    return (F.lit(start) + F.lit(width) * F.floor((y - F.lit(start)) / F.lit(width))).cast("int")


def period_label(pstart, width: int = 4) -> Column:
    """'2009-2013' for the period that starts in 2009 and covers 2009 to 2012."""
    p = _col(pstart)
    return F.when(p.isNotNull(), F.concat_ws("-", p.cast("string"), (p + F.lit(width)).cast("string")))
