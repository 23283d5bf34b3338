"""Document-level text counts and ratios, computed with Spark built-in functions only.

A word is a sequence of characters other than ASCII whitespace. All computation is per row, so there
is no shuffle, and run time is linear in the text length except for one sort. Spark interprets the
lambdas of higher-order array functions, so per-word lambdas are kept to a minimum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from windvane.functions.generators import evaluate_once
from windvane.llm.frames import sanitise_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_non_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_echo_words",
    "n_repeat_words",
)

# Maps each ratio name to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "echo_share": ("n_echo_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}


def ratio(name: str) -> Column:
    """Compute one of ``RATIOS`` from ``compute_text_counts`` output; 0 if the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def _pair_hashes(hashes: Column) -> Column:
    """XOR each word hash with the next one; equal adjacent words give 0."""
    return zip_with(
        hashes, F.slice(hashes, 2, size(hashes)), lambda a, b: a.bitwiseXOR(b)
    )


def _window_hashes(pairs: Column) -> Column:
    """Hash the first six words of each window, which is enough to distinguish most windows."""
    leading_pairs = F.slice(
        pairs, 1, greatest(size(pairs) - (REPEAT_WINDOW - 1), lit(0))
    )

    def combine_hashes(first: Column, pos: Column) -> Column:
        second = shiftleft(pairs[pos + 2], 1)
        third = shiftleft(pairs[pos + 4], 2)
        return first.bitwiseXOR(second).bitwiseXOR(third)

    return transform(leading_pairs, combine_hashes)


def _sorted_by_hash(hashes: Column) -> Column:
    """Return sorted keys packing 32 hash bits above each position, or null if no hash repeats."""
    # Spark sorts an array much faster when its elements are non-nullable.
    keys = transform(
        hashes, lambda hashed, pos: zeroifnull(shiftleft(hashed, 32) + pos)
    )
    return when(size(array_distinct(hashes)) < size(hashes), sort_array(keys))


def _candidate_windows(words: Column, keys: Column) -> Column:
    """Return sorted (window text, position) structs for the windows with a duplicate hash."""

    def has_duplicate_hash(key: Column, idx: Column) -> Column:
        current_hash, prev_hash, next_hash = (
            shiftright(k, 32) for k in (key, get(keys, idx - 1), get(keys, idx + 1))
        )
        return (current_hash == prev_hash) | (current_hash == next_hash)

    def build_window_struct(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        window = concat_ws(
            " ", *(words[pos + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), pos.alias("place"))

    return sort_array(
        transform(F.filter(keys, has_duplicate_hash), build_window_struct)
    )


def _repeated_positions(sorted_windows: Column) -> Column:
    """Return the ascending positions of the windows that equal a neighbour in sort order."""

    def is_repeated(entry: Column, idx: Column) -> Column:
        prev_entry = get(sorted_windows, idx - 1)
        next_entry = get(sorted_windows, idx + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return sort_array(F.filter(sorted_windows, is_repeated)["place"])


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by the windows starting at the given ascending positions."""
    word_counts = transform(
        positions,
        lambda pos, idx: least(get(positions, idx + 1) - pos, lit(REPEAT_WINDOW)),
    )
    return coalesce(aggregate(word_counts, lit(0), lambda acc, x: acc + x), lit(0))


def compute_text_counts(
    documents_df: DataFrame, **passthrough_cols: Column
) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts per ``text``; all are 0 for null text.

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``, ``n_non_letters`` and ``n_capitals``: counted among those code points;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those duplicating an earlier line;
    - ``n_echo_words``: words equal to the preceding word;
    - ``n_repeat_words``: words inside any eight-word window that occurs more than once.
    """
    text = sanitise_text()
    words, lines, pairs, keys = map(col, ("words", "lines", "pairs", "keys"))
    projections = [
        {
            "n_words": size(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "words": words,
            "ink": array_join(words, ""),
            "hashes": transform(words, lambda word: xxhash64(word)),
        },
        {
            "word_chars": length("ink"),
            "n_capitals": length(regexp_replace("ink", r"\P{Lu}+", "")),
            "words": words,
            "marks": regexp_replace("ink", r"\p{L}+", ""),
            "pairs": _pair_hashes(col("hashes")),
        },
        {
            "n_non_letters": length("marks"),
            "n_symbols": length(regexp_replace("marks", NON_SYMBOL_PATTERN, "")),
            "n_echo_words": size(pairs) - size(array_remove(pairs, 0)),
            "words": words,
            "windows": _window_hashes(pairs),
        },
        {"words": words, "keys": _sorted_by_hash(col("windows"))},
        {"suspects": _candidate_windows(words, keys)},
        {"places": _repeated_positions(col("suspects"))},
        {"n_repeat_words": _count_covered_words(col("places"))},
    ]
    df = documents_df.select(
        *(column.alias(name) for name, column in passthrough_cols.items()),
        evaluate_once(
            words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        ),
    )
    # Drop intermediate columns as early as possible, since every row is copied between projections.
    for projection in projections:
        output_cols = [
            name for name in df.columns if name in (*passthrough_cols, *COUNTS)
        ]
        df = df.select(*output_cols, evaluate_once(**projection))
    return df.select(*passthrough_cols, *(col(name).cast("long") for name in COUNTS))
