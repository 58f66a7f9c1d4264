"""Text expressions: whitespace-exact trimming, page-text cleaning, error titles, cards.

Java regular expressions differ from the browser dialect the cleaning rules come from:
Java's ``\\s`` misses U+00A0 and U+FEFF, its ``.`` also stops at U+0085, and Spark's
``trim`` strips only spaces. The classes below are therefore spelled out, and line
starts and ends are written as look-arounds on explicit line terminators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslake.functions.columns import col_of

#: Whitespace as web pages define it: ASCII blanks, line breaks, the Unicode space
#: separators, U+00A0 and the byte-order mark U+FEFF.
WS_CHARS = "\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"
#: Line terminators and "any character but a line terminator".
EOL_CHARS = "\\n\\r\\u2028\\u2029"
NON_EOL = f"[^{EOL_CHARS}]"
LINE_START = f"(?<![^{EOL_CHARS}])"
LINE_END = f"(?![^{EOL_CHARS}])"
WORD = "[A-Za-z0-9_]"

#: Title markers of error pages, matched as lower-case substrings.
ERROR_MARKERS = ("404", "not found", "error", "captcha", "forbidden", "access denied")


#: The same whitespace as a plain character set, for trimming.
WS_SET = ("\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
          + "\u2028\u2029\u202f\u205f\u3000\ufeff")


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of the class above (a set trim, no regex)."""
    return F.btrim(col_of(c), F.lit(WS_SET))


#: The cleaning steps, in order, as (pattern, replacement). Step 1 collapses runs of
#: whitespace; every later step deletes what it matches.
CLEAN_STEPS = [
    # 1: two or more whitespace characters become one space (then trim)
    (f"{WS}{{2,}}", " "),
    # 2: script elements with their body, any case
    ("(?i)<script\\b[\\s\\S]*?</script>", ""),
    # 3: common script residue, any case; the dots of the second are wildcards
    (f"(?i)new{WS}Image\\(\\)|cnx.cmd.push|document\\.write", ""),
    # 4: a URL and the non-whitespace run after it
    (f"https?://{NON_WS}+", ""),
    # 5: a quoted URL
    ("['\"]https?://[^'\"]+['\"]", ""),
    # 6: the shortest {...}, [...] or (...) within one line
    (f"\\{{{NON_EOL}*?\\}}|\\[{NON_EOL}*?\\]|\\({NON_EOL}*?\\)", ""),
    # 7: style elements with their body, any case
    ("(?i)<style\\b[\\s\\S]*?</style>", ""),
    # 8: HTML comments, across lines
    ("<!--[\\s\\S]*?-->", ""),
    # 9: a dot followed by an ASCII word, with hyphens after its first character
    (f"\\.{WORD}[A-Za-z0-9_-]*", ""),
    # 10: a variable declaration up to its semicolon, with an optional leading quote
    (f"['\"]?var{WS}{WORD}+{WS}?={WS}?[^;]+;", ""),
    # 11: empty lines
    (f"{LINE_START}{WS}*[\\r\\n]", ""),
    # 12: whitespace at the start or the end of each line
    (f"{LINE_START}{WS}+|{WS}+{LINE_END}", ""),
    # 13: whitespace-only lines
    (f"{LINE_START}{WS}*{LINE_END}", ""),
]


#: The first of the line-based steps (empty lines, line edges, blank lines).
_LINE_STEPS_FROM = 10


def _apply(out: Column, steps) -> Column:
    for pattern, replacement in steps:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def clean_text(c: str | Column) -> Column:
    """Strip script residue, URLs, bracketed text and blank lines from page text.

    The three line-based steps only differ from a trim when the text still holds a
    line break, so a single-line text skips them. The text after the first ten steps
    is bound once (a one-element array and a lambda), so it is computed once per row.
    """
    first, *middle = CLEAN_STEPS[:_LINE_STEPS_FROM]
    out = trim_ws(F.regexp_replace(col_of(c), *first))
    out = _apply(out, middle)
    line_steps = CLEAN_STEPS[_LINE_STEPS_FROM:]
    has_break = f"[{EOL_CHARS}]"
    out = F.transform(F.array(out), lambda v: F.when(v.rlike(has_break), _apply(v, line_steps))
                      .otherwise(v))[0]
    return trim_ws(out)


def error_title(title: str | Column, whole_word: bool = False) -> Column:
    """True when the lower-cased title contains an error marker; null titles are false.

    With ``whole_word`` a marker must not touch a letter on either side, so that
    "Terror alert" is kept.
    """
    markers = "|".join(m.replace(" ", "\\ ") for m in ERROR_MARKERS)
    pattern = f"(?<!\\p{{L}})(?:{markers})(?!\\p{{L}})" if whole_word else f"(?:{markers})"
    return F.coalesce(F.lower(col_of(title)).rlike(pattern), F.lit(False))


def cut_text(c: str | Column, width: int = 200, marker: str = "...") -> Column:
    """Text longer than ``width`` characters keeps its first ``width`` and gains ``marker``."""
    c = col_of(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(marker))).otherwise(c)
