"""Detect and mask PII row by row using built-in Spark functions, without a shuffle.

Regexes find candidate spans, checksums validate them, and context words adjust their scores.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
)

from gablemark.functions.columns import alias_columns
from gablemark.llm.pii_kinds import NEGATIVE_CONTEXT, RECOGNIZERS, PiiRecognizer

# Field order matters: spans sort by start offset, then by recognizer order.
_RANKED_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class PiiSettings:
    """Settings for the recognizers, minimum span score, and context window size and weight."""

    kinds: Sequence[PiiRecognizer] = RECOGNIZERS
    min_score: float = 0.5
    context_chars: int = 40
    context_weight: float = 0.3


def detect_pii(docs: DataFrame, settings: PiiSettings = PiiSettings()) -> DataFrame:
    """Return ``doc_id``, the detected PII ``spans`` and the ``masked`` text for each row.

    Each span has a ``kind``, a ``score`` from 0 to 1, and zero-based ``start`` (inclusive) and
    ``end`` (exclusive) offsets in code points. Spans are sorted by start, then by recognizer order.
    Spans of different kinds may overlap.

    Null text has no spans and stays null; empty text stays empty. Long texts are not truncated.
    Each row is processed independently, even if its id is null or duplicated.
    """
    detected = docs.select(
        "doc_id", "text", find_pii_spans(col("text"), settings).alias("spans")
    )
    return detected.select(
        "doc_id", "spans", _mask_spans(col("text"), col("spans")).alias("masked")
    )


def mask_pii(text: Column, settings: PiiSettings = PiiSettings()) -> Column:
    """Replace each PII span, or group of overlapping spans, with a tag such as ``<EMAIL>``."""
    return _let(find_pii_spans(text, settings), lambda spans: _mask_spans(text, spans))


def find_pii_spans(text: Column, settings: PiiSettings = PiiSettings()) -> Column:
    """Return the array of PII spans in ``text``, as described in ``detect_pii``."""
    prefilter_chars = "".join(
        sorted({recognizer.marks for recognizer in settings.kinds})
    )
    all_spans = concat(
        *[
            _find_entity_spans(recognizer, text, settings)
            for recognizer in settings.kinds
        ]
    )
    ranked = when(text.rlike(f"[{prefilter_chars}]"), sort_array(all_spans)).otherwise(
        _empty_spans()
    )
    return transform(ranked, lambda span: span.dropFields("rank"))


def _find_entity_spans(
    recognizer: PiiRecognizer, text: Column, settings: PiiSettings
) -> Column:
    """Return the spans detected by a single recognizer.

    Spark does not return match offsets, so they are computed as a prefix sum of the lengths of the
    matches and the gaps between them.
    """

    def score_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            score = _score_match(
                recognizer,
                _extract_context(matches, gaps, i, settings.context_chars),
                settings,
            )
            fields = {
                "start": ends[i] - length(match),
                "rank": lit(settings.kinds.index(recognizer)),
                "end": ends[i],
                "kind": lit(recognizer.name),
                "score": when(recognizer.confirms(match), score),
            }
            return struct(*alias_columns(fields))

        threshold = 0 if recognizer.certain else settings.min_score
        return F.filter(
            transform(matches, build_span), lambda span: span["score"] >= threshold
        )

    def locate_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        end_offsets = _prefix_scan(
            lengths, lambda current, prev: current + zeroifnull(prev)
        )
        return _let(end_offsets, lambda ends: score_spans(matches, gaps, ends))

    def matches_to_spans(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(_empty_spans())

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _extract_context(matches: Column, gaps: Column, i: Column, n_chars: int) -> Column:
    """Return up to ``n_chars`` on each side of match ``i``, stopping at the second match away."""
    before = concat_ws("", get(gaps, i - 1), get(matches, i - 1), gaps[i])
    after = concat_ws("", gaps[i + 1], get(matches, i + 1), get(gaps, i + 2))
    return concat_ws(" ", right(before, lit(n_chars)), left(after, lit(n_chars)))


def _score_match(
    recognizer: PiiRecognizer, context: Column, settings: PiiSettings
) -> Column:
    def adjust_score(context_text: Column) -> Column:
        positive, negative = (
            context_text.rlike(
                rf"(?iu)(?<!\p{{IsLatin}})(?:{words})(?!\p{{IsLatin}})"
            ).cast("int")
            for words in (recognizer.context, NEGATIVE_CONTEXT)
        )
        score = F.round(
            recognizer.score + settings.context_weight * (positive - negative), 6
        )
        return greatest(lit(0.0), least(lit(1.0), score))

    return _let(context, adjust_score)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with tags.

    Slicing UTF-8 requires a scan from the start of the string, so the text is sliced as UTF-32.
    """

    def build_masked(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substr(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), part), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, render_span), suffix)

    running_max = _prefix_scan(spans["end"], greatest)
    masked = _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(running_max, lambda ends: build_masked(utf32, ends)),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: combine(x, get(acc, i - stride)))

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array)).cast("int"))
        return aggregate(exponents, array.cast("array<int>"), step)

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(F.array(value), body)[0]


def _empty_spans() -> Column:
    return F.array().cast(_RANKED_SPANS_TYPE)
