"""Column expressions for text views, keyword rules and model text.

Everything here returns a ``Column`` built from Spark SQL built-ins, so the
rules run in the executors' JVMs next to the scan; no Python is involved per
row.
"""

from __future__ import annotations

from importlib import resources
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.isspace`` sees it: ASCII tab to
# carriage return, the four separators U+001C-U+001F, space, NEL, no-break
# space and the Unicode space separators.  Written with \x{..} escapes so the
# same class works in Java regex and in RE2.
WHITESPACE = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE + "+"
OUTER_WHITESPACE = f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$"

# Tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Regulatory terms IND and NDA as whole, upper-case words.
IND_NDA_PATTERN = r"(?<![\p{L}\p{N}_])(?:IND|NDA)(?![\p{L}\p{N}_])"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """The value as a string, with null read as ''."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def joined(cols: Sequence[str | Column], sep: str = " ") -> Column:
    """Null-filled values joined by ``sep``; a null still leaves its separator."""
    return F.concat_ws(sep, *[as_text(c) for c in cols])


def lower_joined(cols: Sequence[str | Column], sep: str = " ") -> Column:
    return F.lower(joined(cols, sep))


def padded(text: Column) -> Column:
    """One space on each side, so terms like 'hr ' can match at the end."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def _terms_array(terms: Iterable[str]) -> Column:
    return F.array(*[F.lit(t) for t in terms])


def _bound(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the text, with the text worked out once.

    A text expression inside a per-term lambda would be evaluated again for
    every term; as the element of a one-item array it is a plain variable.
    """
    return F.element_at(F.transform(F.array(text), use), 1)


def count_terms(text: Column, terms: Iterable[str]) -> Column:
    """How many listed terms occur in ``text`` as substrings, each at most once.

    Terms are not word-bounded and may overlap: 'sas' hits 'kansas' and both
    'biotechnology' and 'biotechnology research' hit the same phrase.  One
    array expression per list keeps generated code small however long the
    lists grow.
    """
    terms = list(terms)
    if not terms:
        return F.lit(0)
    return _bound(text, lambda v: F.size(F.filter(_terms_array(terms), lambda t: v.contains(t))).cast("int"))


def has_any(text: Column, terms: Iterable[str]) -> Column:
    """Whether any listed term occurs in ``text`` as a substring."""
    terms = list(terms)
    if not terms:
        return F.lit(False)
    return _bound(text, lambda v: F.exists(_terms_array(terms), lambda t: v.contains(t)))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), OUTER_WHITESPACE, "")


def collapse_whitespace(text: Column) -> Column:
    """Replace every run of Unicode white space by one space and strip."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def model_text(cols: Sequence[str | Column]) -> Column:
    """The text a classifier sees: fields joined with ' | ', nulls as '',
    white space collapsed, ends stripped, case kept."""
    return collapse_whitespace(joined(cols, " | "))


def text_md5(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text: a compact document key."""
    return F.md5(text.cast("binary"))


def count_occurrences(text: Column, pattern: str) -> Column:
    """Number of (non-overlapping) matches of a Java regex; repeats count."""
    return F.regexp_count(text, F.lit(pattern)).cast("int")


def first_match(text: Column, rules: Sequence[tuple[str, str]], default: str | None) -> Column:
    """The category of the first rule whose regex matches, else ``default``
    (null when ``default`` is None).

    ``rules`` is an ordered sequence of (category, Java regex) pairs.
    """
    expr = None
    for category, pattern in rules:
        cond = text.rlike(pattern)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def english_stop_words() -> tuple[str, ...]:
    """The 318-word English stop list used by the TF-IDF tokenizer."""
    data = resources.files(__package__).joinpath("english_stop_words.txt").read_text("utf-8")
    return tuple(data.split())


def tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Lower-cased word tokens of ``text`` in order, minus the stop words."""
    raw = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None
    if stops is None:
        return raw
    return F.filter(raw, lambda t: ~F.array_contains(stops, t))
