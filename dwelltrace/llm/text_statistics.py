"""Full-text statistics for the quality rules, using built-in expressions without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwelltrace.functions.arrays import bind
from dwelltrace.llm.columns import WORD_PATTERN, extract_matches, null_to_empty, words

_WINDOW_WORDS = 3
_POSITION_BITS = 32


def text_statistics(text: Column | str) -> Column:
    """Return a struct of text counts, all of which are 0 for null or empty text.

    `n_words` and `word_chars` count words and their code points, `n_symbols` counts the characters
    #*$%&|<>, and `n_capitals` counts uppercase letters. `n_lines` counts lines containing a word,
    and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts words
    covered by any word trigram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(parsed: Column) -> Column:
        counts = {
            "n_words": F.size(parsed["words"]),
            "word_chars": _total_length(parsed["words"]),
            "n_symbols": _total_length(extract_matches(text, r"[#*$%&|<>]+")),
            "n_capitals": _total_length(extract_matches(text, r"\p{Lu}+")),
            "n_lines": F.size(parsed["lines"]),
            "n_dup_lines": F.size(parsed["lines"])
            - F.size(F.array_distinct(parsed["lines"])),
            "n_repeat_words": _count_words_in_repeated_windows(parsed["words"]),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind(
        F.struct(words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts packed (hash, position) keys and compares the actual words only where hashes match.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [tokens[position + k] for k in range(_WINDOW_WORDS)]

    def pack_key(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(position)), _POSITION_BITS) + position

    def resolve_ngram(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("words"),
            position.alias("place"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    last_start = F.size(tokens) - _WINDOW_WORDS
    packed_keys = F.transform(F.sequence(F.lit(0), last_start), pack_key)
    candidates = _filter_duplicate_keys(
        packed_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    repeated_ngrams = _filter_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda entry: entry["words"]
    )
    return F.when(
        last_start > 0,
        bind(F.sort_array(repeated_ngrams["place"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key occurs more than once. Sorting `entries` must order them by key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(F.get(sorted_entries, i - 1)),
                key_fn(F.get(sorted_entries, i + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind(F.sort_array(entries), keep_duplicates)
