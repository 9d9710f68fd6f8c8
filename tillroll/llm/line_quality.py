"""Score documents by a linear-chain conditional random field over their lines.

The field labels every line good or bad. A line's label depends on its own
features, on those of the lines before and after it, and on the labels next to
it. The forward-backward algorithm gives each line's chance to be good; their
mean, weighted by length, is the document's. A last step, fitted on documents,
sets the scale: 0.7 lies where good and bad documents part best.

Labels exist for documents only, so in training each line has its document's.

Scale: scoring is one pass over whole texts without a shuffle. Lines of many
documents are processed side by side. The model is trained on a sample of
labelled documents whose size is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import slices, word_hashes

SAMPLE_ROWS = 4_000
STEPS, RATE, PENALTY = 150, 0.1, 1e-3
#: The score from which a document counts as good.
CUT = 0.7

#: Kinds of bytes that are counted: capitals, digits, symbols, calls, other marks, spaces; letters are the rest.
_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>",
    b"!?",
    b".,;:'\"()[]{}-_/\\+=@~^`",
    b" \t\r\v\f",
)
_KIND = np.zeros(256, np.uint8)
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and bounds: text i has lines ``bounds[i]`` to ``bounds[i + 1]``.

    Every text has a line; a null or empty one has one empty line.
    """
    parts = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    length = ends - starts
    kind = _KIND[data]
    counts = np.stack([np.add.reduceat(kind == k + 1, starts, dtype=np.int64) for k in range(len(_KINDS))], axis=1)
    size = np.maximum(length, 1)
    shares = counts / size[:, None]
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    lines = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)])
    words, at = word_hashes(lines, lower=True)
    again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[: len(words)]))
    n_words = np.maximum(np.diff(at), 1)
    own = np.column_stack([shares, np.diff(again[at]) / n_words, np.minimum(size / n_words, 30), np.log1p(length)])
    bounds = np.searchsorted(ends, np.cumsum([0, *(len(p) + 1 for p in parts)]))
    first, last = np.zeros((2, len(own), 1), bool)
    first[bounds[:-1]], last[bounds[1:] - 1] = True, True
    before = np.where(first, 0, np.roll(own, 1, axis=0))
    after = np.where(last, 0, np.roll(own, -1, axis=0))
    return np.column_stack([np.ones(len(own)), own, before, after]), length, bounds


def chances(scores: np.ndarray, stay: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance to be good, and each line's chance to share the next line's label.

    ``scores`` are log-odds of good, ``stay`` the two log-weights of equal
    neighbouring labels, bad and good. Documents advance side by side.
    """
    lines = np.diff(bounds)
    order = np.argsort(-lines, kind="stable")
    start, lines = bounds[:-1][order], lines[order]
    node = np.column_stack([np.zeros(len(scores)), scores])
    change = np.diag(stay)
    ahead, back = node.copy(), np.zeros_like(node)
    active = [int(np.searchsorted(-lines, -t)) for t in range(int(lines[0]) if len(lines) else 0)]
    for t, n in enumerate(active[1:], 1):
        at = start[:n] + t
        ahead[at] += np.logaddexp(*(ahead[at - 1, k, None] + change[k] for k in (0, 1)))
    for t in range(len(active) - 1, 0, -1):
        at = start[: active[t]] + t
        inner = node[at] + back[at]
        back[at - 1] = np.logaddexp(*(inner[:, k, None] + change[:, k] for k in (0, 1)))
    total = ahead + back
    norm = np.logaddexp(total[:, 0], total[:, 1])
    both = np.zeros((len(scores), 2))
    both[:-1] = np.exp(np.minimum(ahead[:-1] + stay + (node + back)[1:] - norm[:-1, None], 0))
    both[bounds[1:] - 1] = 0
    return np.exp(total[:, 1] - norm), both


@dataclass(frozen=True)
class LineModel:
    """Weights of the features, of equal neighbouring labels, and the scale of documents."""

    weights: np.ndarray
    stay: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def odds(self, features: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-odds of a document's mean chance, its lines weighted by length."""
        good, _ = chances(features @ self.weights, self.stay, bounds)
        weight = length + 1e-3
        mean = np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])
        mean = np.clip(mean, 1e-9, 1 - 1e-9)
        return np.log(mean / (1 - mean))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text, higher where it is likelier good."""
        odds = self.slope * (self.odds(*line_features(texts)) - self.middle) + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-odds))


def train(texts: pa.Array, good: np.ndarray) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of the lines' labels, both labels weighing the same."""
    features, length, bounds = line_features(texts)
    lines = np.diff(bounds)
    label = np.repeat(good, lines)
    share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) / lines
    weight = np.repeat(share, lines)
    linked = np.ones(len(label), bool)
    linked[bounds[1:] - 1] = False
    seen = np.column_stack([~label & linked, label & linked])
    scale = np.maximum(features.std(axis=0), 1e-3)
    scale[0], size = 1, features.shape[1]
    scaled = features / scale
    theta, mean, square = np.zeros((3, size + 2))
    for step in range(1, STEPS + 1):
        chance, both = chances(scaled @ theta[:size], theta[size:], bounds)
        slope = np.append(scaled.T @ (weight * (label - chance)), weight @ (seen - both)) - PENALTY * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    model = LineModel(theta[:size] / scale, theta[size:])
    odds = model.odds(features, length, bounds)
    order = np.argsort(odds)
    # Cut where the fewest documents are on the wrong side.
    right = np.cumsum(np.where(good[order], -1, 1))
    at = int(right.argmax())
    middle = odds[order[at : at + 2]].mean() if 0 < right[at] else odds.min() - 1
    return LineModel(model.weights, model.stay, 1 / max(odds.std(), 1e-3), float(middle))


def train_from(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LineModel:
    """A model from about ``sample_rows`` labelled documents; ``labels`` has ``doc_id`` and ``quality`` (1 is good).

    Null labels are left out. Without labelled documents every score is ``CUT``.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality").toArrow()
    if not len(rows):
        width = line_features(pa.array([""]))[0].shape[1]
        return LineModel(np.zeros(width), np.zeros(2))
    return train(rows["text"].combine_chunks(), rows["quality"].to_numpy() == 1)


def _scored(model: LineModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(part) for part in slices(batch.column(1))]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row, null and empty texts included."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scored(model), "doc_id long, score double")
