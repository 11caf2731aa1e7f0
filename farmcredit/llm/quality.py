"""Quality rules: a table of thresholds, compiled into one projection of built-in Spark functions."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.llm.corpus import WORD_PATTERN, repartition_if_small, sanitized_text

_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for on was with as be this by at are from have not".split(),
    *"der die und den von zu das mit sich für des auf im ist nicht dem ein eine als".split(),
    *"de la le et les un une en du est que pour dans qui au sur par pas avec".split(),
    *"el y los se del las por con para una no su es al lo".split(),
)

# Maps each ratio metric to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a count or ratio, applied to texts with at least ``from_words`` words."""

    measure: str
    lowest: float | None = None
    highest: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Return whether the metric is out of bounds. A ratio with a zero denominator always passes."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        is_out_of_bounds = (value < F.lit(self.lowest)) | (value > F.lit(self.highest))
        return F.coalesce(
            is_out_of_bounds & (counts["n_words"] >= self.from_words), F.lit(False)
        )


THRESHOLDS = (
    Threshold("n_words", lowest=10),
    Threshold("repeat_word_share", highest=0.2),
    Threshold("mean_word_length", lowest=2, highest=15),
    Threshold("symbols_per_word", highest=0.1),
    Threshold("letter_share", lowest=0.5),
    Threshold("capital_share", highest=0.5),
    Threshold("stop_word_share", lowest=0.03, from_words=50),
    Threshold("dup_line_share", highest=0.5, from_words=50),
    Threshold("bullet_line_share", highest=0.9, from_words=50),
    Threshold("ellipsis_line_share", highest=0.5, from_words=50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), body)[0]


def _filter_duplicates_by_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort by their key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), keep_adjacent_duplicates)


def _repeated_ngram_starts(words: Column, hashes: Column) -> Column:
    """Return the start positions of repeated n-grams in ascending order.

    Each n-gram's position and 32 bits of its hash are packed into one long. Sorting these yields a
    small set of candidates, which are then compared by their words to rule out hash collisions.
    """

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    packed_ngrams = F.transform(
        hashes, lambda ngram_hash, start: F.shiftleft(ngram_hash, 32) + start
    )
    candidates = F.transform(
        _filter_duplicates_by_key(packed_ngrams, lambda x: F.shiftright(x, 32)),
        unpack_ngram,
    )
    return F.sort_array(
        _filter_duplicates_by_key(candidates, lambda candidate: candidate["words"])[
            "start"
        ]
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_NGRAM_SIZE)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)


def _ngram_hashes(words: Column) -> Column:
    """Hash each n-gram in position order. ``words`` must contain at least one n-gram."""
    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(_NGRAM_SIZE))
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words that belong to a repeated n-gram. The sort is skipped when all hashes are distinct."""

    def count_from_hashes(hashes: Column) -> Column:
        may_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            may_repeat,
            _let(_repeated_ngram_starts(words, hashes), _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > _NGRAM_SIZE, _let(_ngram_hashes(words), count_from_hashes)
    ).otherwise(0)


def _ends_in_ellipsis(line: Column) -> Column:
    return F.right(line, F.lit(8)).rlike(r"(\.\.\.|…)\s*\z")


def _remove_chars(text: Column, character_class: str) -> Column:
    return F.regexp_replace(text, f"[{character_class}]+", "")


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of all counts for a text. Lines without a word are ignored.

    Character classes are matched only against the ``unusual`` field, which excludes a-z and whitespace.
    """

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        other_chars = parts["unusual"]
        word_chars = F.length(F.concat_ws("", words))
        case_variants = sorted(
            {
                variant
                for word in stop_words
                for variant in (word, word.capitalize(), word.upper())
            }
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.length(_remove_chars(other_chars, "^#*$%&|<>")),
            "n_letters": word_chars
            - F.length(_remove_chars(other_chars, r"\p{L}\p{M}")),
            "n_capitals": F.length(_remove_chars(other_chars, r"^\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    other_chars = _remove_chars(text, string.ascii_lowercase + string.whitespace)
    return _let(
        F.struct(
            all_words.alias("words"),
            nonblank_lines.alias("lines"),
            other_chars.alias("unusual"),
        ),
        build_counts,
    )


def quality_report(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Build a single struct expression with a text's ``counts``, its ``failed`` metrics and a ``kept`` flag."""

    def apply_thresholds(counts: Column) -> Column:
        violations = [
            F.when(threshold.is_broken(counts), threshold.measure)
            for threshold in thresholds
        ]
        failed = F.filter(
            F.array(*violations).cast("array<string>"),
            lambda metric: metric.isNotNull(),
        )
        return F.struct(
            counts.alias("counts"),
            failed.alias("failed"),
            (F.size(failed) == 0).alias("kept"),
        )

    return _let(
        _let(text, lambda bound_text: _compute_text_counts(bound_text, stop_words)),
        apply_thresholds,
    )


def with_quality_report(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct column with the ``quality_report`` of each row's full ``text``.

    Rows are scored independently on the map side, so ids may be null or duplicated. Null or empty text
    has zero counts and fails the minimum word count. There is no length limit: the cost is that of
    sorting the text's words. Bounds are inclusive, and empty input returns no rows. Other columns are
    preserved; an existing ``quality`` is replaced. For languages outside ``STOP_WORDS``, pass their stop words.
    """
    return repartition_if_small(docs).withColumn(
        "quality", quality_report(sanitized_text(), thresholds, stop_words)
    )


def drop_low_quality_documents(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``with_quality_report`` flags as ``kept``, with all columns unchanged."""
    return docs.filter(quality_report(sanitized_text(), thresholds, stop_words)["kept"])
