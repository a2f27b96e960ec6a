"""Exact counts on a whole text, computed within its row by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.expressions import let, coalesce_empty, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


def text_statistics(docs: DataFrame, *kept: Column | str) -> DataFrame:
    """The ``kept`` columns and these counts, all 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: the runs between ASCII white space, and their code points.
    - ``n_symbols``: characters among ``SYMBOLS``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words inside any window of five words that occurs more than once.
    - ``n_upper`` and ``n_non_letters``: capitals, and characters of words that are no letters.
    """
    text = coalesce_empty("text")
    # Nearly all of a text is lower case and space. One pass drops that for the other counts.
    unusual = regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    parts = docs.select(
        struct(*kept).alias("kept"),
        words(text).alias("words"),
        unusual.alias("unusual"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _length_without(f"[^{SYMBOLS}]+"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(_build_word_windows(col("words")), _count_repeated_words),
        "n_upper": _length_without(r"\P{Lu}+"),
        "n_non_letters": _length_without(r"[\p{L}\p{M}]+"),
    }
    return parts.select(
        "kept.*", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _length_without(pattern: str) -> Column:
    return length(regexp_replace("unusual", pattern, ""))


def _build_word_windows(all_words: Column) -> Column:
    starts = F.slice(all_words, 1, greatest(size(all_words) - WINDOW_WORDS + 1, lit(0)))

    def window(first: Column, index: Column) -> Column:
        return concat_ws(" ", first, F.slice(all_words, index + 2, WINDOW_WORDS - 1))

    return transform(starts, window)


def _count_repeated_words(windows: Column) -> Column:
    """Sort the windows so that equal ones meet; most texts have none and skip that."""

    def repeated_starts(by_text: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            beside = (get(by_text, index + step)["window"] for step in (-1, 1))
            return entry["window"].isin(*beside)

        return sort_array(F.filter(by_text, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(new_words, lit(0), lambda total, count: total + count)

    entries = transform(
        windows,
        lambda window, index: struct(window.alias("window"), index.alias("start")),
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    return when(all_differ, 0).otherwise(
        let(let(sort_array(entries), repeated_starts), covered)
    )
