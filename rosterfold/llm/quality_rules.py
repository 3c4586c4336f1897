"""Rule-based cleaning that filters lines first, then documents by the fraction of text removed.

Everything is computed per row with built-in functions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.nested import let, struct_of
from rosterfold.llm.documents import WORD_PATTERN, select_texts, word_count

LineRule = Callable[[Column], Column]

# Sentence-ending punctuation in Latin, Arabic, Devanagari or CJK script.
_SENTENCE_END = r"[.!?…؟।](?![\p{L}\p{N}])|[。！？]"
# Punctuation repeated for emphasis, as in "NOW!!" or "cheap$$$".
_REPEATED_PUNCTUATION = r"[!?#*$%&<>=~^]{2,}"
# Menu and breadcrumb separators. ">" and "/" only match when surrounded by spaces.
_SEPARATOR = r"[|»›·•>/](?:(?<![>/])|(?<= .)(?= ))"
# Link and button labels, matched against the entire line.
_NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal notices, consent banners and other page boilerplate.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Longer lines are treated as prose that happens to mention a boilerplate phrase.
_MAX_NOTICE_LENGTH = 200
_SYMBOL = r"[#*$%&|<>]"


def _has_high_density(pattern: str, line: Column) -> Column:
    """Check whether a pattern occurs at least twice in a line and at least once per four words."""
    match_count = F.regexp_count(line, F.lit(pattern))
    return let(
        match_count, lambda count: (count >= 2) & (4 * count >= word_count(line))
    )


def has_bad_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence terminator or has excessive repeated punctuation."""
    return ~line.rlike(_SENTENCE_END) | _has_high_density(_REPEATED_PUNCTUATION, line)


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu, a breadcrumb trail or a single link label."""
    label_pattern = rf"(?iU)\A\W*+(?:{'|'.join(_NAVIGATION_LABELS)})\W*+\z"
    return line.rlike(label_pattern) | _has_high_density(_SEPARATOR, line)


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains a boilerplate phrase."""
    phrase_pattern = rf"(?i)\b(?:{'|'.join(_BOILERPLATE_PHRASES)})\b"
    return (F.length(line) <= _MAX_NOTICE_LENGTH) & line.rlike(phrase_pattern)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": has_bad_punctuation,
}


def _apply_line_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    """Return ``clean_text``, the fraction of line characters removed, and lines removed per rule."""

    def classify_line(line: Column) -> Column:
        first_violation = F.coalesce(
            *(F.when(rule(line), name) for name, rule in rules.items())
        )
        return struct_of(
            line=line, fault=F.when(line.rlike(WORD_PATTERN), first_violation)
        )

    def summarize(classified: Column) -> Column:
        def select_lines(violation: str | None) -> Column:
            return F.filter(
                classified, lambda entry: entry["fault"].eqNullSafe(violation)
            )["line"]

        original_length, clean_length = (
            F.length(F.array_join(x, ""))
            for x in (classified["line"], select_lines(None))
        )
        return struct_of(
            clean_text=F.array_join(select_lines(None), "\n"),
            lost_share=(original_length - clean_length)
            / F.greatest(original_length, F.lit(1)),
            **{
                f"n_{name}_lines": F.size(select_lines(name)).cast("long")
                for name in rules
            },
        )

    return let(F.transform(F.split(text, "\n"), classify_line), summarize)


def _window_hashes(items: Column, width: int, current_width: int = 1) -> Column:
    """Hash every sliding window of ``width`` words, doubling ``current_width`` at each step."""
    if current_width == width:
        return items
    step = min(current_width, width - current_width)

    def hash_pairs(items: Column) -> Column:
        left, right = (
            F.slice(items, start, F.size(items) - step) for start in (1, 1 + step)
        )
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return _window_hashes(let(items, hash_pairs), width, current_width + step)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by any window of ``width`` words that occurs more than once.

    Most texts have no duplicate window hashes and short-circuit to zero. Otherwise the windows
    themselves are sorted, which makes duplicates adjacent in O(n log n) for a text of any length.
    """

    def get_window(start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + offset] for offset in range(width)))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - width)
    windows = F.transform(
        starts, lambda start: struct_of(window=get_window(start), start=start)
    )
    return (
        F.when(F.size(words) <= width, 0)
        .when(let(_window_hashes(words, width), _count_duplicates) == 0, 0)
        .otherwise(
            let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _text_metrics(text: Column, window_size: int) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines_with_words = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(lines_with_words, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window_size),
        }
        return struct_of(**{name: count.cast("long") for name, count in counts.items()})

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics)


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
) -> DataFrame:
    """Remove lines that violate a rule, and flag the documents that pass as ``kept``.

    Each output row has its ``doc_id`` and:

    - Metrics of the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (lines that contain a word and duplicate an earlier line), and
      ``n_repeat_words`` (words in a window of ``repeat_window`` words that occurs more than once).
    - ``base_failed``: it has fewer than ``min_words`` words, or over ``max_repeat_percent`` repeat.
    - ``kept``: it passed both checks, and at most ``max_lost_share`` of its characters were removed.
    - ``clean_text``, ``lost_share`` and ``n_<rule>_lines``, where each line counts towards the first
      rule it violates. Blank lines never violate a rule.

    A null or empty text has no words and therefore fails. Rows are evaluated independently, including
    duplicates and rows without an id. Other columns are ignored, and empty input produces no rows.
    """
    text = F.col("text")
    results = struct_of(
        measures=_text_metrics(text, repeat_window),
        cleaning=_apply_line_rules(text, rules),
    )
    # The generator blocks predicate pushdown, so filtering on ``kept`` does not recompute the results.
    evaluated = select_texts(docs).select("doc_id", F.inline(F.array(results)))

    num_words = F.col("measures.n_words")
    num_repeated = F.col("measures.n_repeat_words")
    base_failed = (num_words < min_words) | (
        100 * num_repeated > max_repeat_percent * num_words
    )
    passes_checks = ~base_failed & (F.col("cleaning.lost_share") <= max_lost_share)
    return evaluated.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        passes_checks.alias("kept"),
        "cleaning.*",
    )
