"""Passage-level deduplication using sliding sentence spans and sliding word windows.

Every span of a few consecutive sentences is hashed. Only hashes are joined across the corpus, and a sentence is removed
if it lies in a span that has occurred before. A word is also removed if it lies in a word window that has occurred
before, so a long duplicate passage is removed in full regardless of sentence boundaries.

There are too many windows to join individually. Each has an *anchor*, its n-gram with the minimum hash, and consecutive
windows that share an anchor form a *segment*, which is joined like a span. Equal windows have equal anchors, so
individual windows are compared only between segments that have the same anchor but different content.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import (
    split_batches,
    read_table,
    sentences,
    prepare_texts,
)
from tablewarden.operators.joins import join_dimension
from tablewarden.operators.tasks import Batches, map_batches, iter_tuples
from tablewarden.session import spool

_SPAN_SCHEMA = "doc_id bigint, variant int, first int, stop int, in_words boolean, high bigint, low bigint"
_WINDOWS_SCHEMA = (
    "doc_id bigint, variant int, first int, high bigint, lows array<bigint>"
)
_LOCATION_COLUMNS = "doc_id, variant, first, stop, in_words"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_removed_sentences int, n_removed_chars int"
)
_REMOVED_RANGES_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("stop", pa.int32())])
)
_WORD_PATTERN = re.compile(r"\S+\s*")

# These two settings only control how the work is partitioned. They do not affect the result.
_ANCHOR_WORDS = 16
_MAX_ANCHOR_CANDIDATES_PER_TASK = 64


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds: a span needs at least ``sentences`` sentences and ``min_words`` words, or ``long_words`` words.

    The minimum word count keeps short stock phrases from counting as a passage, and ``long_words`` lets one or two
    long sentences qualify. A window is any ``window_words`` consecutive words, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 25
    long_words: int = 40
    window_words: int = 51

    def spans(self, word_counts: Sequence[int]) -> set[tuple[int, int]]:
        """Return the shortest span starting at each sentence and the shortest ending at it, as ``(first, stop)``.

        Together they cover any qualifying sequence of sentences in full without extending beyond it.
        """
        word_offsets = list(accumulate(word_counts, initial=0))
        span_ranges = set()
        for i, offset in enumerate(word_offsets):
            boundary = max(
                i + self.sentences, bisect_left(word_offsets, offset + self.min_words)
            )
            if (
                stop := min(
                    boundary, bisect_left(word_offsets, offset + self.long_words)
                )
            ) < len(word_offsets):
                span_ranges.add((i, stop))
            boundary = min(
                i - self.sentences,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            if (
                first := max(
                    boundary, bisect_right(word_offsets, offset - self.long_words) - 1
                )
            ) >= 0:
                span_ranges.add((first, i))
        return span_ranges


def repeated_passages(
    spark: SparkSession, source: str, span_sentences: int = 3
) -> DataFrame:
    """Read the documents and remove every passage that occurs earlier in the corpus."""
    return remove_repeated_spans(read_table(spark, source), SpanRule(span_sentences))


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each document's deduplicated ``text``, removal counts and ``removed`` character ranges.

    Spans and windows are compared ignoring case and whitespace. The first occurrence by ``doc_id`` (nulls first) and
    then position is kept, so duplicates within a document are removed too. Rows with the same id and text count as one
    document and get the same result. Null and fully duplicated texts become empty, and a text too short for a span or
    window is never changed. A sentence counts as removed only if it is removed in full.
    """
    texts_df = prepare_texts(docs).selectExpr("doc_id", "hash(text) AS variant", "text")
    spans = _filter_duplicate_candidates(
        spool(map_batches(texts_df, partial(_hash_spans, rule=rule), _SPAN_SCHEMA))
    )
    first_occurrences = spool(_find_first_occurrences(spans))
    duplicates = _find_duplicate_spans(spans, first_occurrences).union(
        _find_duplicate_windows(texts_df, first_occurrences, rule.window_words)
    )
    schema = f"{_RESULT_SCHEMA}, removed array<struct<start int, stop int>>"
    return map_batches(
        _join_spans(texts_df, duplicates, "left"), _remove_spans_from_batches, schema
    )


def _join_spans(texts_df: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to the list of its ``spans``. All such joins in one plan share a single shuffle of the texts."""
    fields = ", ".join(spans.drop("doc_id", "variant").columns)
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        F.expr(f"collect_list(struct({fields}))")
    )
    spans_by_doc = spans_by_doc.toDF("cut_id", "cut_variant", "spans")
    return texts_df.join(
        spans_by_doc, F.expr("doc_id <=> cut_id AND variant = cut_variant"), how
    ).drop("cut_id", "cut_variant")


def _filter_duplicate_candidates(spans: DataFrame) -> DataFrame:
    """Drop rows whose ``high`` (half of a span's hash, or a segment's anchor) is unique, which prunes most rows."""
    duplicate_keys = spans.groupBy("high").count().filter("count > 1").drop("count")
    return spool(spans.join(spool(duplicate_keys), "high", "semi"))


def _find_first_occurrences(spans: DataFrame) -> DataFrame:
    return spans.groupBy("high", "low").agg(
        F.expr(f"min(struct({_LOCATION_COLUMNS})) AS earliest"), F.expr("count(*) AS n")
    )


def _find_duplicate_spans(spans: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    repeated_spans = join_dimension(
        spans, first_occurrences.filter("n > 1").drop("n"), ["high", "low"], "inner"
    )
    return repeated_spans.filter(f"struct({_LOCATION_COLUMNS}) > earliest").select(
        *_LOCATION_COLUMNS.split(", ")
    )


def _find_duplicate_windows(
    texts_df: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Find duplicate windows in the segments not removed in full, which contain every window's first occurrence.

    Candidates that share an anchor are compared in one task. For skewed anchors, windows are distributed individually.
    """
    segments = (
        first_occurrences.selectExpr("high", "earliest.*")
        .filter("in_words")
        .drop("in_words")
    )
    candidates = spool(
        join_dimension(
            segments,
            segments.groupBy("high").count().filter("count > 1"),
            ["high"],
            "inner",
        )
    )

    def hash_candidate_windows(condition: str) -> DataFrame:
        candidate_texts = _join_spans(
            texts_df, candidates.filter(condition).drop("count"), "inner"
        )
        return map_batches(
            candidate_texts, partial(_hash_windows, width=width), _WINDOWS_SCHEMA
        )

    def explode_windows(window_hashes: DataFrame) -> DataFrame:
        location_exprs = [
            "doc_id",
            "variant",
            "first + i AS first",
            f"first + i + {width} AS stop",
            "true AS in_words",
        ]
        return window_hashes.selectExpr("*", "posexplode(lows) AS (i, low)").selectExpr(
            *location_exprs, "high", "low"
        )

    unskewed_df = explode_windows(
        hash_candidate_windows(
            f"count <= {_MAX_ANCHOR_CANDIDATES_PER_TASK}"
        ).repartition("high")
    )
    unskewed_df = unskewed_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY high, low ORDER BY doc_id, variant, first) AS n",
    )
    skewed_df = explode_windows(
        hash_candidate_windows(f"count > {_MAX_ANCHOR_CANDIDATES_PER_TASK}")
    )
    return (
        unskewed_df.filter("n > 1")
        .drop("high", "low", "n")
        .union(_find_duplicate_spans(skewed_df, _find_first_occurrences(skewed_df)))
    )


def _hash_spans(batches: Batches, rule: SpanRule) -> Batches:
    for batch in split_batches(batches):
        row_indices = []
        ranges = []
        in_words = []
        digests = []
        for row_index, (text,) in enumerate(iter_tuples(batch, "text")):
            sentence_words = [sentence.lower().split() for sentence in sentences(text)]
            normalized_sentences = [
                " ".join([*words, ""]).encode() for words in sentence_words
            ]
            spans = sorted(rule.spans([len(words) for words in sentence_words]))
            word_hashes = _hash_words(text)
            segments = _find_anchored_segments(word_hashes, rule.window_words)
            row_indices += [row_index] * (len(spans) + len(segments))
            in_words += [False] * len(spans) + [True] * len(segments)
            ranges += spans
            digests += [
                xxhash.xxh3_128_digest(b"".join(normalized_sentences[first:stop]))
                for first, stop in spans
            ]
            for first, stop, anchor in segments:
                ranges.append((first, stop))
                digests.append(
                    anchor.to_bytes(8) + xxhash.xxh3_64_digest(word_hashes[first:stop])
                )
        if row_indices:
            first, stop = np.array(ranges, np.int32).T
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            columns = [
                *batch.select(["doc_id", "variant"]).take(row_indices).columns,
                first,
                stop,
                in_words,
                high,
                low,
            ]
            yield pa.record_batch(
                columns,
                names=["doc_id", "variant", "first", "stop", "in_words", "high", "low"],
            )


def _hash_words(text: str) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )


def _find_anchored_segments(
    word_hashes: np.ndarray, width: int
) -> list[tuple[int, int, int]]:
    """Return ``(first, stop, anchor)`` for each segment, in word offsets. On a tie, the first n-gram is the anchor."""
    if len(word_hashes) < width:
        return []
    ngram_hashes = word_hashes
    ngram_size = min(_ANCHOR_WORDS, width)
    for step in _doubling_steps(ngram_size):
        ngram_hashes = (
            ngram_hashes[:-step] ^ ngram_hashes[:-step] >> 29
        ) * 0x9E3779B97F4A7C15 + ngram_hashes[step:]
    min_indices = np.arange(len(ngram_hashes))
    for step in _doubling_steps(width - ngram_size + 1):
        min_hashes = ngram_hashes[min_indices]
        min_indices = np.where(
            min_hashes[step:] < min_hashes[:-step],
            min_indices[step:],
            min_indices[:-step],
        )
    starts = np.flatnonzero(np.diff(min_indices, prepend=-1))
    stops = [*(starts[1:] + width - 1).tolist(), len(word_hashes)]
    return list(zip(starts.tolist(), stops, ngram_hashes[min_indices[starts]].tolist()))


def _doubling_steps(length: int) -> list[int]:
    """Return the increments that grow a window from one item to ``length``, each at most doubling its size."""
    return [min(1 << i, length - (1 << i)) for i in range((length - 1).bit_length())]


def _hash_windows(batches: Batches, width: int) -> Batches:
    for batch in split_batches(batches):
        row_indices = []
        segment_starts = []
        anchors = []
        offsets = [0]
        digests = bytearray()
        for row_index, (text, segments) in enumerate(
            iter_tuples(batch, "text", "spans")
        ):
            hash_bytes = _hash_words(text).tobytes()
            for segment in segments:
                window_starts = range(segment["first"], segment["stop"] - width + 1)
                digests += b"".join(
                    [
                        xxhash.xxh3_64_digest(hash_bytes[8 * i : 8 * (i + width)])
                        for i in window_starts
                    ]
                )
                row_indices.append(row_index)
                segment_starts.append(segment["first"])
                anchors.append(segment["high"])
                offsets.append(offsets[-1] + len(window_starts))
        window_hashes = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.frombuffer(digests, "<i8"))
        )
        columns = [
            *batch.select(["doc_id", "variant"]).take(row_indices).columns,
            np.int32(segment_starts),
            anchors,
            window_hashes,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "variant", "first", "high", "lows"]
        )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        deduplicated = [
            _remove_spans_from_text(text, spans) if spans else (text, 0, [])
            for text, spans in iter_tuples(batch, "text", "spans")
        ]
        remaining_texts, n_removed_sentences, removed_ranges = zip(*deduplicated)
        result = {
            "doc_id": batch["doc_id"],
            "text": pa.array(remaining_texts, pa.string()),
            "n_removed_sentences": pa.array(n_removed_sentences, pa.int32()),
            "n_removed_chars": pa.array(
                [
                    sum(stop - start for start, stop in doc_ranges)
                    for doc_ranges in removed_ranges
                ],
                pa.int32(),
            ),
            "removed": pa.array(removed_ranges, _REMOVED_RANGES_TYPE),
        }
        yield pa.record_batch(result)


def _remove_spans_from_text(
    text: str, spans: list[dict[str, int]]
) -> tuple[str, int, list[tuple[int, int]]]:
    """Return ``text`` without ``spans``, the number of fully removed sentences, and the merged character ranges."""
    sentence_offsets = list(accumulate(map(len, sentences(text)), initial=0))
    word_offsets = [0, *(word.end() for word in _WORD_PATTERN.finditer(text))]

    def to_char_range(span: dict[str, int]) -> tuple[int, int]:
        offsets = word_offsets if span["in_words"] else sentence_offsets
        return offsets[span["first"]], offsets[span["stop"]]

    remaining_parts = []
    removed_ranges = []
    position = 0
    for start, stop in sorted(map(to_char_range, spans)):
        remaining_parts.append(text[position:start])
        if removed_ranges and start <= position:
            start = removed_ranges.pop()[0]
        position = max(position, stop)
        removed_ranges.append((start, position))
    boundary_counts = (
        bisect_right(sentence_offsets, stop) - bisect_left(sentence_offsets, start)
        for start, stop in removed_ranges
    )
    return (
        "".join([*remaining_parts, text[position:]]),
        sum(max(n_boundaries - 1, 0) for n_boundaries in boundary_counts),
        removed_ranges,
    )
