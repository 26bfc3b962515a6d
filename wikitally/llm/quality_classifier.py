"""Text quality classifier: a linear support vector machine over n-gram indicators scaled
by the log-count ratios of a naive Bayes model.

The indicators say which hashed byte trigrams and repeated-word patterns occur in a text.
Each is multiplied by the log ratio of its smoothed frequencies in good and bad texts; a
hinge-loss model is fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import map_batches

#: Slots for hashed trigrams; the repeated-word patterns follow them.
TRIGRAM_SLOTS = 1 << 16
#: A word followed by itself once, twice, three times in a row.
REPEAT_PATTERNS = 3
SLOTS = TRIGRAM_SLOTS + REPEAT_PATTERNS


@dataclass(frozen=True)
class Model:
    """Weight of each indicator, and the line that turns a margin into log-odds of good quality."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, slots: np.ndarray) -> float:
        """0 to 1; indicators count by their share, so that long texts do not score by length."""
        margin = self.weights[slots].sum() / np.sqrt(max(1, len(slots)))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def indicators(text: str | None) -> np.ndarray:
    """Sorted slots of the n-grams that occur in the whole text; empty for null and empty texts."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    seen = np.zeros(SLOTS, dtype=bool)
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    if len(raw) > 2:
        key = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
        seen[(key * np.uint32(2654435761)) >> np.uint32(16)] = True
    words = data.split()
    same = np.fromiter(map(bytes.__eq__, words, words[1:]), dtype=bool, count=max(0, len(words) - 1))
    for i in range(REPEAT_PATTERNS):
        run = same[i:].copy()
        for back in range(1, i + 1):
            run &= same[i - back:len(same) - back]
        seen[TRIGRAM_SLOTS + i] = run.any()
    return np.flatnonzero(seen)


def fit(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0, cost: float = 1.0,
        passes: int = 12, seed: int = 7) -> Model:
    """Fit the model on indicator rows and their labels (True: good).

    With labels of one class only, or none, every text gets the share of good labels (0.5
    without labels).
    """
    n = len(rows)
    if n == 0 or good.all() or not good.any():
        share = (good.sum() + 1) / (n + 2)
        return Model(np.zeros(SLOTS), 0.0, float(np.log(share / (1 - share))))
    counts = np.full((2, SLOTS), smoothing)
    for slots, label in zip(rows, good, strict=True):
        counts[int(label), slots] += 1
    frequency = counts / (np.array([[(~good).sum()], [good.sum()]]) + 2 * smoothing)
    ratio = np.log(frequency[1] / frequency[0])

    values = [ratio[slots] / np.sqrt(max(1, len(slots))) for slots in rows]
    square = np.array([v @ v for v in values]) + 1e-12
    sign = np.where(good, 1.0, -1.0)
    upper = cost * n / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, dual, random = np.zeros(SLOTS), np.zeros(n), np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(n):
            gradient = sign[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), upper[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    margins = np.array([weights[s] @ v for s, v in zip(rows, values, strict=True)])
    slope, offset = _calibrate(margins, good)
    return Model(weights * ratio, slope, offset)


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the labels to the margins by Newton steps, with softened targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x @ (target - p) - 1e-3 * line)
        line += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def train(examples: DataFrame, text: str, label: str, key: str, max_rows: int = 6000) -> Model:
    """Fit a model on labelled texts.

    Learns from about ``max_rows`` examples, or all if there are fewer, so that the fit takes
    bounded memory.  The hash of ``key`` decides which, so that reruns agree.  Rows without a
    label are left out.
    """
    labelled = examples.where(F.col(label).isNotNull())
    share = min(1.0, max_rows / max(1, labelled.count()))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    sample = (labelled.where(draw < int(share * 1_000_000))
              .select(F.col(text).cast("string").alias("text"), (F.col(label) > 0).alias("good")))

    def prepare():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            slots = [indicators(t).astype(np.int32).tobytes() for t in batch.column(0).to_pylist()]
            return pa.RecordBatch.from_arrays([pa.array(slots, pa.binary()), batch.column(1)],
                                              ["slots", "good"])
        return work

    found = map_batches(sample, prepare, "slots binary, good boolean").collect()
    return fit([np.frombuffer(r.slots, dtype=np.int32) for r in found],
               np.array([r.good for r in found], dtype=bool))


def score(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
          score_col: str = "score") -> DataFrame:
    """The columns ``keep`` of every row and the quality score of its whole text.

    Null texts score as empty ones.  Other columns of the input play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*[F.col(c) for c in keep], F.col(text).cast("string").alias("_scored_text"))

    def prepare():
        fitted = shared.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = [fitted.score(indicators(t)) for t in batch.column(len(keep)).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(values, pa.float64())], [*keep, score_col])
        return work

    schema = rows.drop("_scored_text").schema.add(score_col, "double")
    return map_batches(rows, prepare, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fifth of the ids that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
