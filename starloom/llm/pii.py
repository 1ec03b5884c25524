"""Detection and redaction of personally identifiable information (PII).

The generators in :mod:`starloom.llm.pii_candidates` produce candidate spans, which may overlap. Spans
with a conclusive format, such as a card number with a valid check digit, are always redacted. Boosted
trees score the rest by format and context, with a threshold per PII kind calibrated on a holdout set.
When spans above their thresholds overlap, the highest-scoring one is selected.

Each row is processed independently and in full, in one pass without a shuffle, so null and duplicate
ids have no effect. A null text has no spans and stays null. Offsets are in code points, and end
offsets are exclusive.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8, xxhash64

from starloom.llm.boosting import BoostedTrees, calibrate_threshold, fit_boosted_trees
from starloom.llm.corpus import text_or_empty, unpack_row, pack_row
from starloom.llm.pii_candidates import KINDS, Candidate, features, generate_candidates
from starloom.llm.pii_examples import generate_synthetic_examples
from starloom.llm.shipping import ship_library

_HOLDOUT_FRACTION = 0.3
_CANDIDATE_BATCH_SIZE = 10_000
_LABEL_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_REDACTION_ARROW_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({**_LABEL_FIELDS, "certain": pa.bool_()})),
        "redacted": pa.string(),
    }
)
_REDACTION_SCHEMA = "spans array<struct<start int, end int, kind string, certain boolean>>, redacted string"


class Span(NamedTuple):
    """A detected PII span. ``certain`` is true if its format alone is conclusive."""

    start: int
    end: int
    kind: str
    certain: bool


@dataclass(frozen=True)
class PiiDetector:
    """A trained boosted-tree model with a redaction score threshold for each PII kind."""

    model: BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in ``text``, sorted by position."""
        candidates = list(generate_candidates(text))
        selected = [candidate for candidate in candidates if candidate.certain]
        coverage_mask = bytearray(len(text))
        for start, end, *_ in selected:
            coverage_mask[start:end] = b"c" * (end - start)
        uncertain = [
            span
            for span in candidates
            if coverage_mask.find(0, span.start, span.end) >= 0
        ]
        for score, span in sorted(
            zip(self._scores(text, uncertain), uncertain), reverse=True
        ):
            if (
                score > self.thresholds[span.kind]
                and coverage_mask.find(b"m", span.start, span.end) < 0
            ):
                coverage_mask[span.start : span.end] = b"m" * (span.end - span.start)
                selected.append(span)
        return sorted(
            Span(span.start, span.end, span.kind, span.certain) for span in selected
        )

    def _scores(self, text: str, candidates: Sequence[Candidate]) -> Iterator[float]:
        feature_rows = (features(text, candidate) for candidate in candidates)
        while batch := list(islice(feature_rows, _CANDIDATE_BATCH_SIZE)):
            yield from self.model.score(np.array(batch))


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]`` and add the redacted ``spans``."""
    ship_library(docs.sparkSession)

    def redact_text(text: str) -> tuple[list[tuple], str | None]:
        spans = detector.spans(text)
        return list(map(tuple, spans)), _redact_spans(text, spans) if spans else None

    @arrow_udf(_REDACTION_SCHEMA)
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact_text(text.as_py()) for text in texts], _REDACTION_ARROW_TYPE
        )

    text = make_valid_utf8(text_or_empty())
    detections = docs.select(pack_row(), redact_batch(text).alias("found"))
    redacted_text = coalesce("found.redacted", "row.text")
    return unpack_row(detections, text=redacted_text, spans=col("found.spans"))


def train_detector(
    labelled_docs: DataFrame,
    max_candidates: int = 100_000,
    min_probability: float = 0.5,
) -> PiiDetector:
    """Fit and calibrate a detector on rows of ``text`` and ``spans`` (start, end and kind).

    A candidate is positive if it exactly matches a labelled span. Features are computed on the
    executors, and at most ``max_candidates``, sampled by hash, are collected for training. Candidates
    from 30% of the texts are held out to calibrate the scores at which a candidate is positive with
    probability ``min_probability``.
    """
    ship_library(labelled_docs.sparkSession)
    text_hash = xxhash64("text").alias("draw")
    texts = labelled_docs.select(text_or_empty().alias("text"), "spans", text_hash)
    schema = "draw long, kind string, label boolean, features array<double>"
    candidates = texts.mapInArrow(_label_candidates, schema)
    sample = candidates.orderBy(*candidates.columns).limit(max_candidates).toArrow()
    text_hashes, kinds, labels = (
        sample[name].to_numpy() for name in ("draw", "kind", "label")
    )
    holdout_mask = text_hashes % 100 < 100 * _HOLDOUT_FRACTION
    if len(set(labels[~holdout_mask])) < 2:
        raise ValueError("training needs both true and false candidates")

    feature_matrix = np.stack(sample["features"].to_numpy())
    model = fit_boosted_trees(feature_matrix[~holdout_mask], labels[~holdout_mask])
    scores = model.score(feature_matrix)

    def compute_threshold(kind: str) -> float:
        mask = holdout_mask & (kinds == kind)
        return calibrate_threshold(scores[mask], labels[mask], min_probability)

    return PiiDetector(model, {kind: compute_threshold(kind) for kind in KINDS})


def build_starter_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Build a training DataFrame from the synthetic examples in :mod:`starloom.llm.pii_examples`."""
    texts, spans = zip(*generate_synthetic_examples(count, seed))
    table = pa.table(
        {
            "text": list(texts),
            "spans": pa.array(spans, pa.list_(pa.struct(_LABEL_FIELDS))),
        }
    )
    return spark.createDataFrame(table)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_example(text: str, spans: list[dict] | None, draw: int) -> Iterator[dict]:
        ground_truth = {
            (span["start"], span["end"], span["kind"])
            for span in filter(None, spans or ())
        }
        for candidate in generate_candidates(text):
            label = (candidate.start, candidate.end, candidate.kind) in ground_truth
            yield {
                "draw": draw,
                "kind": candidate.kind,
                "label": label,
                "features": features(text, candidate),
            }

    for batch in batches:
        if rows := [
            row for example in batch.to_pylist() for row in label_example(**example)
        ]:
            yield pa.RecordBatch.from_pylist(rows)


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
