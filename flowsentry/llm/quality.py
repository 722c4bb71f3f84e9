"""Rule-based quality filtering that compiles a table of thresholds into a single SQL expression."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowsentry.functions.sql import array, is_in, literal, safe_divide, struct
from flowsentry.llm.expressions import WORD_PATTERN, let, split_lines, split_words
from flowsentry.llm.frames import pack_row, unpack_row


class Threshold(NamedTuple):
    """Inclusive bounds for a quality metric; None means unbounded on that side."""

    measure: str
    least: float | None = None
    most: float | None = None


# Language-independent rules that reject short or highly repetitive text.
BASE_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("repeat_word_share", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbols_per_word", most=0.1),
    Threshold("stop_word_share", least=0.03),
    Threshold("upper_case_word_share", most=0.5),
    Threshold("duplicate_line_share", most=0.5),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have
    der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als
    de la le et les en des un du une que est pour par dans avec qui pas sur au
    de la que el en y los las se del un por con no una su para es al lo
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"\A\s*+[-*•‣◦▪]\s"
_ELLIPSIS_PATTERN = r"(?:\.\.\.|…)\s*+\z"
_UPPERCASE_WORD_PATTERN = r"\A\P{L}*+\p{Lu}{2}\P{Ll}*+\z"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_upper_case_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "upper_case_word_share": ("n_upper_case_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``failed_rules`` (out-of-range metrics) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace and blank lines are ignored. A duplicate line equals an earlier
    line; a repeated word belongs to a trigram that occurs more than once in the text. Ratios with a zero
    denominator are 0, so null and empty texts fail on length. Each row is evaluated independently,
    without truncation, a shuffle or a UDF.
    """
    report_df = pack_row(
        docs, report=quality_report_expr("text", thresholds, stop_words)
    )
    count_exprs = {name: f"report.counts.{name}" for name in COUNT_COLUMNS}
    return unpack_row(
        report_df,
        **count_exprs,
        failed_rules="report.failed_rules",
        kept="size(report.failed_rules) = 0",
    )


def passes_quality(
    text_expr: str,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> str:
    """Return a SQL predicate equivalent to the ``kept`` column of ``evaluate_quality``."""
    return f"size({quality_report_expr(text_expr, thresholds, stop_words)}.failed_rules) = 0"


def quality_report_expr(
    text_expr: str, thresholds: Sequence[Threshold], stop_words: Iterable[str]
) -> str:
    """Return SQL for a struct of ``counts`` and ``failed_rules``. Thresholds may be any three-value rows."""
    rule_exprs = [_failed_rule_expr(*threshold) for threshold in thresholds]
    failed_rules = f"array_compact({array([*rule_exprs, 'CAST(NULL AS STRING)'])})"
    return let(
        struct(counts="counts", failed_rules=failed_rules),
        counts=_text_counts_expr(text_expr, stop_words),
    )


def _failed_rule_expr(
    measure: str, min_value: float | None, max_value: float | None
) -> str:
    """Return SQL that evaluates to the metric's name if it is out of range, and to null otherwise."""
    if measure in RATIOS:
        value_expr = safe_divide(*(f"counts.{name}" for name in RATIOS[measure]))
    elif measure in COUNT_COLUMNS:
        value_expr = f"counts.{measure}"
    else:
        raise ValueError(
            f"Unknown measure {measure!r}; choose from {', '.join([*COUNT_COLUMNS, *RATIOS])}."
        )
    return f"if({value_expr} < {literal(min_value)} OR {value_expr} > {literal(max_value)}, {literal(measure)}, NULL)"


def _text_counts_expr(text_expr: str, stop_words: Iterable[str]) -> str:
    def count_matches(array_expr: str, pattern: str) -> str:
        return f"size(filter({array_expr}, item -> item RLIKE {literal(pattern)}))"

    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(body, {literal(_SYMBOL_PATTERN)})",
        "n_stop_words": f"size(filter(words, word -> {is_in('word', _expand_case_variants(stop_words))}))",
        "n_upper_case_words": count_matches("words", _UPPERCASE_WORD_PATTERN),
        "n_repeat_words": _count_repeated_words("words"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": count_matches("lines", _BULLET_PATTERN),
        "n_ellipsis_lines": count_matches("lines", _ELLIPSIS_PATTERN),
    }
    return let(
        struct(
            **{name: f"CAST({count_exprs[name]} AS BIGINT)" for name in COUNT_COLUMNS}
        ),
        body=f"coalesce({text_expr}, '')",
        words=split_words("body"),
        lines=f"filter({split_lines('body')}, line -> line RLIKE {literal(WORD_PATTERN)})",
    )


def _expand_case_variants(words: Iterable[str]) -> list[str]:
    """Return each word as given and capitalised, to avoid lowercasing the whole text."""
    return sorted({variant for word in words for variant in (word, word.capitalize())})


def _count_repeated_words(words_expr: str) -> str:
    """Return SQL that counts the words in repeated trigrams, each once. Sorting makes duplicate trigrams adjacent."""
    repeated_positions = "filter(runs, (run, i) -> run.triple IN (get(runs, i - 1).triple, get(runs, i + 1).triple)).place"
    count_expr = let(
        "aggregate(transform(places, (own, i) -> least(3, own - get(places, i - 1))), 0, (total, n) -> total + n)",
        place=f"sequence(0, size({words_expr}) - 3)",
        triple=f"transform(place, i -> concat({words_expr}[i], ' ', {words_expr}[i + 1], ' ', {words_expr}[i + 2]))",
        runs="sort_array(arrays_zip(triple, place))",
        places=f"sort_array({repeated_positions})",
    )
    return f"if(size({words_expr}) < 4, 0, {count_expr})"
