"""Exact substring deduplication across a corpus, using bucketed suffix arrays.

A fixed-length window is a duplicate if an adjacent suffix in sorted order starts with the same window. A suffix array
of the whole corpus would not fit in memory, so suffixes are sorted per bucket. A rolling hash selects an anchor for
each window, a content-defined substring of half its length. The anchor is the bucket key, so identical windows land
in the same bucket. Consecutive windows usually share an anchor and are shuffled together as one segment.

Buckets with a single distinct segment need no sorting, and their text is never shuffled. The remaining buckets are
highly repetitive, which suits prefix-free parsing. Buckets too large for one task are partitioned by the full window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    expand_lengths,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
    rolling_hash,
    find_run_boundaries,
    rebatch_by_key,
)
from kerbline.llm.bloom import join_annotations
from kerbline.llm.prefix_free import sort_suffixes
from kerbline.llm.tables import get_shuffle_partitions, stage, select_texts
from kerbline.plans.joins import join_null_safe
from kerbline.plans.staging import release

_HASHED_BYTES = 8
# Kept small to fit in the CPU cache, since each input byte produces several wider intermediate values.
_BATCH_BYTES = 1 << 17
_COMPARISON_BATCH_SIZE = 2048
_SPAN_SCHEMA = "doc_id long, start long, end long"


def _find_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor offset: the leftmost minimum-hash position with at least half the window left."""
    hashes = rolling_hash(data, _HASHED_BYTES)
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    covered = 1
    n_candidates = window - window // 2 + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima[: len(data) - window + 1] & (1 << 31) - 1


def _build_segments(texts: DataFrame, window: int) -> DataFrame:
    """Group consecutive windows that share an anchor into segments.

    Each row has the segment's ``start`` and ``length``, and hashes of its ``anchor`` and ``content``. Consecutive
    identical segments, as in periodic text, collapse into one row with their count (``copies``) and total ``extent``.
    """

    def segment_chunk(
        data: np.ndarray, offsets: np.ndarray, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        anchors = _find_anchors(data, window)
        for text_end in offsets[(offsets > 0) & (offsets < len(data))]:
            anchors[max(0, text_end - window + 1) : text_end] = -1
        boundaries = find_run_boundaries(anchors)
        is_valid = anchors[boundaries[:-1]] >= 0
        starts = boundaries[:-1][is_valid]
        ends = boundaries[1:][is_valid] + window - 1
        rows = np.searchsorted(offsets, starts, side="right") - 1
        content_hashes = hash_spans(data, starts, ends)
        runs = find_run_boundaries(rows, content_hashes)
        starts, rows = starts[runs[:-1]], rows[runs[:-1]]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(rows),
                "start": starts - offsets[rows],
                "length": ends[runs[:-1]] - starts,
                "extent": ends[runs[1:] - 1] - starts,
                "copies": np.diff(runs),
                "anchor": hash_spans(
                    data, anchors[starts], anchors[starts] + window // 2
                ),
                "content": content_hashes[runs[:-1]],
            }
        )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A run that crosses a chunk boundary becomes two segments, which does not affect the result.
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            for pos in range(0, len(data) - window + 1, _BATCH_BYTES):
                yield segment_chunk(
                    data[pos : pos + _BATCH_BYTES + window - 1],
                    offsets - pos,
                    batch["doc_id"],
                )

    schema = "doc_id long, start long, length long, extent long, copies long, anchor long, content long"
    return texts.filter(F.octet_length("text") >= window).mapInArrow(
        segment_batches, schema
    )


def _with_bytes(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Extract each variant's ``bytes`` from its representative document and stage the result."""
    passthrough_cols = ["start", "anchor", "copies", "bucket_size"]

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            (data, offsets), spans = (
                flatten_bytes(batch["text"]),
                batch["wanted"].flatten(),
            )
            rows, _ = expand_lengths(batch["wanted"].value_lengths().to_numpy())
            starts, buffer = (
                offsets[rows] + spans.field("start").to_numpy(),
                data.tobytes(),
            )
            slices = [
                buffer[i : i + length]
                for i, length in zip(starts.tolist(), spans.field("length").to_numpy())
            ]
            metadata = {name: spans.field(name) for name in passthrough_cols}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows), **metadata, "bytes": slices}
            )

    doc_spans = stage(
        variants.groupBy("doc_id").agg(
            F.collect_list(F.struct("length", *passthrough_cols)).alias("wanted")
        )
    )
    schema = (
        ", ".join(f"{name} long" for name in ["doc_id", *passthrough_cols])
        + ", bytes binary"
    )
    result = stage(
        join_annotations(texts, doc_spans, "inner").mapInArrow(extract_bytes, schema)
    )
    release(doc_spans)
    return result


def _find_repeats_by_sorting(variants: DataFrame, window: int) -> DataFrame:
    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_key(
            split_batches_by_bytes(batches, "bytes", _BATCH_BYTES), "anchor"
        ):
            data, offsets = flatten_bytes(buckets["bytes"])
            rows, positions = expand_lengths(np.diff(offsets) - window + 1)
            suffix_array = sort_suffixes(
                data, offsets, offsets[rows] + positions, window
            )
            is_repeated = np.zeros(len(data), bool)
            windows = sliding_window_view(data, window)
            for i in range(0, len(suffix_array), _COMPARISON_BATCH_SIZE):
                suffixes = suffix_array[i : i + _COMPARISON_BATCH_SIZE + 1]
                prefixes = windows[suffixes]
                is_equal = (prefixes[1:] == prefixes[:-1]).all(axis=1)
                is_repeated[suffixes[1:][is_equal]] = is_repeated[
                    suffixes[:-1][is_equal]
                ] = True
            boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
            rows = np.searchsorted(offsets, boundaries[::2], side="right") - 1
            shift = buckets["start"].to_numpy()[rows] - offsets[rows]
            ends = boundaries[1::2] + shift + window - 1
            yield pa.record_batch(
                {
                    "doc_id": buckets["doc_id"].take(rows),
                    "start": boundaries[::2] + shift,
                    "end": ends,
                }
            )

    partitioned = variants.select("anchor", "doc_id", "start", "bytes").repartition(
        get_shuffle_partitions(variants), "anchor"
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        find_repeats, _SPAN_SCHEMA
    )


def _find_repeats_by_window(variants: DataFrame, window: int) -> DataFrame:
    """Find repeated spans as the complement of the windows that occur only once.

    A unique window keeps its position through the aggregation, so no join is needed.
    """
    windows = variants.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {window})) AS place"
    )
    unique_windows = (
        windows.groupBy(
            "anchor", F.xxhash64(F.substring("bytes", F.col("place") + 1, window))
        )
        .agg(
            F.sum("copies").alias("copies"),
            *[F.min(name).alias(name) for name in ("doc_id", "start", "place")],
        )
        .filter("copies = 1")
    )
    # Each run of repeated windows is bounded by unique windows or by sentinel positions just outside its segment.
    sentinels = variants.selectExpr(
        "doc_id", "start", f"explode(array(-1, length(bytes) - {window} + 1)) AS place"
    )
    boundaries = unique_windows.select("doc_id", "start", "place").union(sentinels)
    return (
        boundaries.selectExpr(
            "*", "lead(place) OVER (PARTITION BY doc_id, start ORDER BY place) AS next"
        )
        .filter("next > place + 1")
        .select(
            "doc_id",
            F.expr("start + place + 1"),
            F.expr(f"start + next - 1 + {window}"),
        )
        .toDF("doc_id", "start", "end")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, max_bucket_size: int
) -> DataFrame:
    """Stage a list of possibly overlapping ``repeats`` for each document that contains repeated spans."""
    segments = stage(_build_segments(texts, window))
    buckets = segments.groupBy("anchor").agg(
        F.expr("sum(copies) AS n"), F.expr("min(content) < max(content) AS mixed")
    )
    candidates = stage(
        join_null_safe(segments, buckets.filter("n > 1").drop("n"), ["anchor"], "inner")
    )
    release(segments)

    variants = stage(
        candidates.filter("mixed")
        .groupBy("anchor", "content")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("doc_id", "start", "length")).alias("first"),
        )
        .select("anchor", "copies", "first.*")
    )
    # Every window of a duplicate segment is repeated, so only buckets with a unique segment need further checks.
    duplicate_segments = candidates.join(
        variants.filter("copies = 1"), ["doc_id", "start"], "left_anti"
    )
    bucket_stats = variants.groupBy("anchor").agg(
        F.count("*").alias("bucket_size"), F.min("copies").alias("fewest")
    )
    variant_bytes = _with_bytes(
        texts,
        join_null_safe(
            variants, bucket_stats.filter("fewest = 1"), ["anchor"], "inner"
        ),
    )
    spans = (
        duplicate_segments.selectExpr("doc_id", "start", "start + extent AS end")
        .union(
            _find_repeats_by_sorting(
                variant_bytes.filter(F.col("bucket_size") <= max_bucket_size), window
            )
        )
        .union(
            _find_repeats_by_window(
                variant_bytes.filter(F.col("bucket_size") > max_bucket_size), window
            )
        )
    )
    repeats = stage(
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("repeats")
        )
    )
    release(candidates, variants, variant_bytes)
    return repeats


def remove_repeated_spans(
    docs: DataFrame, window: int = 400, max_bucket_size: int = 4096
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed, including overlapping ones. Texts
    shorter than ``window`` are unchanged, and duplicate rows count as separate occurrences.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start`` and exclusive
    ``end``) and the ``kept`` bytes, which may start or end inside a multi-byte character.

    Whole segments are compared by two 64-bit hashes. ``max_bucket_size`` caps the number of segments in a bucket that
    is suffix-sorted and does not affect the result.
    """
    if window < 2 * _HASHED_BYTES:
        raise ValueError(f"a window has at least {2 * _HASHED_BYTES} bytes")

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            (data, offsets), repeats = (
                flatten_bytes(batch["text"]),
                batch["repeats"].flatten(),
            )
            rows, _ = expand_lengths(
                pc.list_value_length(batch["repeats"]).fill_null(0).to_numpy()
            )
            # Leave a one-position gap after each text so that spans from adjacent documents are not merged.
            starts, ends = (
                np.sort(
                    np.minimum(
                        offsets[rows] + repeats.field(name).to_numpy(),
                        offsets[rows + 1],
                    )
                    + rows
                )
                for name in ("start", "end")
            )
            is_new_span = starts > np.r_[-1, ends][:-1]
            rows = rows[is_new_span]
            starts = starts[is_new_span] - rows
            ends = ends[np.roll(is_new_span, -1)] - rows
            run_lengths = np.diff(np.r_[0, np.c_[starts, ends].ravel(), len(data)])
            retained_bytes = data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
            spans = pa.StructArray.from_arrays(
                [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": pa.ListArray.from_arrays(
                        span_offsets.astype(np.int32), spans
                    ),
                    "kept": to_binary_array(
                        retained_bytes,
                        offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    ),
                }
            )

    texts = select_texts(docs)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return join_annotations(
        texts, _find_repeated_spans(texts, window, max_bucket_size), "left"
    ).mapInArrow(remove_spans, schema)
