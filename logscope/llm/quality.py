"""Document quality from a kernel ridge model over statistics of the text.

Each text is summed up in a few statistics. Random Fourier features turn a
linear model over them into one with a Gaussian kernel. Its normal equations
are sums over rows, so every partition adds up its own and Spark adds up the
partitions; only sums reach the driver. Isotonic calibration then turns ridge
scores into the share of good documents seen at that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.hashing import slices, texts, word_bounds, word_hashes
from logscope.workspace import Scratch

FEATURES, RIDGE, KERNEL_WIDTH, STEPS = 96, 1e-3, 4.0, 500
_KIND = np.zeros(256, np.int64)  # 0 marks, 1 lower case, 2 upper case, 3 digits, 4 white space, 5 beyond ASCII
for _c in range(256):
    _KIND[_c] = 5 if _c > 127 else 4 if _c in (9, 10, 11, 12, 13, 32) else 3 if chr(_c).isdigit() else 2 if chr(_c).isupper() else 1 if chr(_c).islower() else 0


def text_statistics(text: np.ndarray) -> np.ndarray:
    """Size, make-up and repetition of a whole text, each on a scale of about one."""
    start, end = word_bounds(text)
    n = len(start)
    if not n:
        return np.zeros(12)
    kinds = np.bincount(_KIND[text], minlength=6) / len(text)
    words = word_hashes(text)
    last = text[end - 1]
    marks = (_KIND[last] == 0) & (last != 46) & (last != 44)
    doubled = _KIND[text[np.maximum(end - 2, 0)]] == 0
    length = end - start
    return np.array([
        np.log1p(n) / 5, kinds[0] * 5, kinds[2] * 3, kinds[3] * 5, kinds[5] * 2, (text == 10).mean() * 20,
        length.mean() / 5, length.std() / 5, marks.mean(), doubled.mean(), len(np.unique(words)) / n, (words[1:] == words[:-1]).mean() if n > 1 else 0.0,
    ])


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibrated steps."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # ridge scores at which the calibrated share is known
    shares: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        wave = np.cos((stats - self.mean) / self.scale @ self.waves + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([wave, np.ones((len(stats), 1))])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores; a trace of the ridge score keeps apart what calibration puts on one step."""
        raw = self.ridge(stats)
        return np.clip(0.99 * np.interp(raw, self.steps, self.shares) + 0.01 / (1 + np.exp(-np.clip(4 * raw - 2, -30, 30))), 0, 1)


def _stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [text_statistics(t).tolist() for t in texts(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(found, pa.list_(pa.float64()))], ["rest", "stats"])


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input with ``stats array<double>`` in place of its text; a column of that name is replaced.

    Null, empty and blank texts have zeros.
    """
    others = [c for c in docs.columns if c not in (text_col, "stats")]
    rest = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    rows = docs.select(rest.alias("rest"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(_stats, f"rest {rows.schema['rest'].dataType.simpleString()}, stats array<double>")
    return out.select(*[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)], "stats")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)


def _normal_sums(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        x = model.features(_matrix(batch))
        total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def _ridge_steps(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = np.clip(np.round(model.ridge(_matrix(batch)) * STEPS), -STEPS, 2 * STEPS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], ["step", "label"])


def _isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``value``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def train_quality(labelled: DataFrame, label_col: str = "quality", seed: int = 11) -> QualityModel:
    """Fit on all labelled rows of ``with_statistics``. Rows without label are ignored; without any, every score is one half."""
    random = np.random.default_rng(seed)
    scratch = Scratch(labelled.sparkSession, "quality")
    stats = scratch.save("labelled", labelled.where(F.col(label_col).isNotNull()).select("stats", F.col(label_col).cast("double").alias("label")))
    sums = stats.select(F.posexplode("stats").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("scale")).orderBy("i").collect()
    size = len(text_statistics(np.empty(0, np.uint8)))
    mean, scale = np.array([[r.mean, r.scale] for r in sums]).T if sums else np.zeros((2, size))
    model = QualityModel(mean, np.maximum(scale, 0.05), random.normal(0, 1 / KERNEL_WIDTH, (size, FEATURES)) * 2, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not sums:
        return model
    cells = stats.mapInArrow(lambda b: _normal_sums(b, model), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = cells.sort_values("cell")["value"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * total[-1, -2] * np.eye(FEATURES + 1) / FEATURES, total[:, -1])
    counts = stats.mapInArrow(lambda b: _ridge_steps(b, model), "step long, label double").groupBy("step").agg(F.avg("label").alias("share"), F.count("*").alias("n")).toPandas().sort_values("step")
    model.steps, model.shares = counts["step"].to_numpy() / STEPS, _isotonic(counts["share"].to_numpy(), counts["n"].to_numpy())
    return model


def _apply(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = model.score(_matrix(batch)) if batch.num_rows else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(score)], ["rest", "score"])


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """The columns of ``with_statistics`` with ``score double`` (0 to 1) in place of ``stats``; a column ``score`` is replaced."""
    others = [c for c in described.columns if c not in ("stats", "score")]
    rest = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    rows = described.select(rest.alias("rest"), "stats")
    out = rows.mapInArrow(lambda b: _apply(b, model), f"rest {rows.schema['rest'].dataType.simpleString()}, score double")
    return out.select(*[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)], "score")
