"""Finding and redacting credentials, in built-in functions only and without a shuffle.

Three fixed patterns find the well-known forms. Beyond them, every long run of identifier
characters is scored by a `CharacterModel`, and those that look random are secrets too.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.arrays import at, bind, prefix_scan
from dwelltrace.functions.barrier import with_column_barrier
from dwelltrace.llm.character_model import CharacterModel
from dwelltrace.llm.columns import (
    extract_matches,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from dwelltrace.llm.sampling import bounded_sample

# The fixed kinds of secret: a value assigned to a telling name, a cloud access key, a hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_MIN_ASSIGNED_CHARS = 8
_IDENTIFIER_CHAR = r"[A-Za-z0-9+/_-]"
_SORTABLE_SPAN_SCHEMA = "struct<start: int, order: int, end: int, kind: string>"


@dataclass(frozen=True)
class SecretScanner:
    """The fixed patterns, and a model for all other secrets.

    Attributes:
        model: Scores how random a string looks.
        min_chars: The shortest run that is scored.
        min_distinct: A run of fewer different characters, such as a ruled line, holds no secret.
        min_score: The least log-likelihood ratio per character of a secret, in nats.
    """

    model: CharacterModel
    min_chars: int = 16
    min_distinct: int = 6
    min_score: float = 0.75

    def spans(self, text: Column | str, with_names: bool = True) -> Column:
        """A list of (`start`, `end`, `kind`) in code points, by start and then kind.

        Ends are exclusive. An assignment's span starts at its name or, without `with_names`, at
        its value. Spans of fixed kinds may overlap each other; a `random` one is listed only where
        no other span contains it.
        """

        def assigned_length(match: Column) -> Column:
            value = F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            return F.when(
                value >= _MIN_ASSIGNED_CHARS, F.length(match) if with_names else value
            )

        text = null_to_empty(text)
        run = f"(?<!{_IDENTIFIER_CHAR}){_IDENTIFIER_CHAR}{{{self.min_chars},}}(?:==?(?!\\w))?"
        found = F.concat(
            _spans(text, "assign", ASSIGNMENT_PATTERN, assigned_length),
            _spans(text, "access", ACCESS_KEY_PATTERN),
            _spans(text, "hex", HEX_PATTERN),
            _spans(text, "random", run, self._length_if_random),
        )

        def without_contained(ordered: Column, reach: Column) -> Column:
            def is_listed(span: Column, i: Column) -> Column:
                return (span["kind"] != "random") | (span["end"] > at(reach, i - 1))

            return F.transform(
                F.filter(ordered, is_listed), lambda span: span.dropFields("order")
            )

        return _with_running_max_end(F.sort_array(found), without_contained)

    def _length_if_random(self, run: Column) -> Column:
        is_varied = F.size(F.array_distinct(F.split(run, ""))) >= self.min_distinct
        score = self.model.score(F.rtrim(run, F.lit("=")))
        return F.when(is_varied & (score >= self.min_score), F.length(run))


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add the `spans` of all secrets in each whole `text`, as `SecretScanner.spans` lists them.

    A null or empty text has none. The work grows nearly in proportion to a text's length, however
    many secrets it holds. A repeated row is answered each time, and an empty table gives no rows.
    All columns are passed on, nulls included, except one named `spans`.
    """
    return unpack_columns(
        with_column_barrier(pack_columns(docs), "spans", scanner.spans("row.text")),
        "spans",
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[REDACTED]"
) -> DataFrame:
    """The same rows and columns, with each secret in `text` replaced by `mask`.

    An assignment keeps its name, and secrets that overlap get one mask. Any other text, null and
    empty included, stays as it is.
    """
    text = F.col("text")

    def masked(spans: Column, reach: Column) -> Column:
        def rebuild(letters: Column) -> Column:
            def between(start: Column, end: Column) -> Column:
                return F.array_join(F.slice(letters, start + 1, end - start), "")

            def up_to_end_of(span: Column, i: Column) -> Column:
                before = between(at(reach, i - 1), span["start"])
                return F.when(
                    span["start"] >= at(reach, i - 1), F.concat(before, F.lit(mask))
                )

            rest = between(F.array_max(reach), F.size(letters))
            return F.concat(F.array_join(F.transform(spans, up_to_end_of), ""), rest)

        return F.when(F.size(spans) > 0, bind(F.split(text, ""), rebuild)).otherwise(
            text
        )

    return docs.withColumn(
        "text", _with_running_max_end(scanner.spans(text, with_names=False), masked)
    )


def build_training_samples(docs: DataFrame, max_documents: int = 2_000) -> DataFrame:
    """Rows of `sample` and `is_random` to fit a model, from at most `max_documents` documents.

    What the fixed patterns find there is random, and so are digests in the usual encodings of
    keys. The remaining words and numbers are ordinary, also when joined in the styles of code.
    """
    chosen = bounded_sample(docs.select("doc_id").dropna(), "doc_id", max_documents)
    texts = docs.select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id", "left_semi"
    )
    text = null_to_empty("text")
    fixed = f"{ACCESS_KEY_PATTERN}|{HEX_PATTERN}"

    def with_next(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.array(word, F.get(words, i + 1)))

    def tagged(samples: Column, is_random: bool) -> Column:
        flag = F.lit(is_random).alias("is_random")
        return F.transform(
            samples, lambda sample: F.struct(sample.alias("sample"), flag)
        )

    words = extract_matches(
        F.regexp_replace(text, f"{fixed}|{ASSIGNMENT_PATTERN}", " "),
        f"{_IDENTIFIER_CHAR}+",
    )
    pairs = texts.select(
        F.explode(bind(F.array_distinct(words), with_next)).alias("pair")
    )
    pairs = pairs.groupBy(F.col("pair")[0].alias("word")).agg(
        F.max(F.col("pair")[1]).alias("next")
    )
    word = F.col("word")
    following = F.coalesce("next", "word")
    made = F.concat(
        tagged(
            F.array(
                word, _choose_by_hash(_generate_identifiers(word, following), word)
            ),
            False,
        ),
        tagged(F.array(_choose_by_hash(_keys(word), word)), True),
    )
    found = texts.select(
        F.inline(tagged(extract_matches(text, fixed), True))
    ).distinct()
    return pairs.select(F.inline(made)).union(found)


def _choose_by_hash(choices: list[Column], by: Column) -> Column:
    return F.elt((F.pmod(F.hash(by), F.lit(len(choices))) + 1), *choices)


def _generate_identifiers(word: Column, following: Column) -> list[Column]:
    """Two words in the usual styles of names, paths and serial numbers."""
    number = F.crc32(word).cast("string")
    return [
        F.concat(F.lower(word), F.initcap(following)),
        F.concat(F.initcap(word), F.initcap(following)),
        F.lower(F.concat_ws("_", word, following)),
        F.upper(F.concat_ws("_", word, following)),
        F.concat_ws("-", word, following, F.left(number, F.lit(4))),
        F.concat_ws("/", word, following),
        F.concat_ws("/", number, word),
    ]


def _keys(word: Column) -> list[Column]:
    """A digest of the word in the usual encodings of keys."""
    digest = F.md5(word)
    encoded = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    plain = F.translate(encoded, "+/", "")
    url_safe = F.translate(encoded, "+/", "-_")
    return [
        digest,
        F.upper(digest),
        encoded,
        url_safe,
        plain,
        F.upper(plain),
        F.lower(plain),
    ]


def _spans(
    text: Column,
    kind: str,
    pattern: str,
    length_of: Callable[[Column], Column] = F.length,
) -> Column:
    """The places of the last `length_of(match)` characters of each match; none where it is null.

    Splitting at the pattern gives the gaps between the matches, and a running sum of the lengths
    of gaps and matches gives where each match ends.
    """
    strides = F.zip_with(
        extract_matches(text, pattern),
        F.split(text, pattern),
        lambda match, gap: F.length(gap) + F.length(null_to_empty(match)),
    )

    def placed(lengths: Column) -> Column:
        def span(length: Column, end: Column) -> Column:
            fields = F.struct(end - length, F.lit(KINDS.index(kind)), end, F.lit(kind))
            return F.when(length.isNotNull(), fields.cast(_SORTABLE_SPAN_SCHEMA))

        spans = F.array_compact(
            F.zip_with(lengths, prefix_scan(strides, operator.add), span)
        )
        return F.when(F.array_max(lengths).isNotNull(), spans).otherwise(F.array())

    return bind(F.transform(extract_matches(text, pattern), length_of), placed)


def _with_running_max_end(
    spans: Column, use: Callable[[Column, Column], Column]
) -> Column:
    """`use(spans, reach)`, where `reach` lists the furthest end up to each of the sorted spans."""
    return bind(
        spans,
        lambda own: bind(prefix_scan(own["end"], F.greatest), lambda r: use(own, r)),
    )
