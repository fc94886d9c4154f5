"""Quality classifier: a Gaussian kernel over document statistics, approximated by random Fourier features.

Each text is reduced to a few statistics of the whole of it: size, word length, shares of kinds of characters, and how
well it compresses.  Cosines of random projections of these stand for a Gaussian kernel, and a ridge regression on
them gives a raw score.  Tasks sum the normal equations of their rows, so only matrices of a fixed size travel, however
many labelled rows there are.  An isotonic curve then turns raw scores into shares of good documents; it is fitted on
labelled rows that the regression has not seen, counted in bins of equal width.

Labels are learned from rows whose ``crc32(doc_id)`` modulo 5 is not 0; a quarter of them calibrates.  Only the text
counts for a score.

Defined cases: a null text is scored as an empty one; rows with a null label, and labels without a document, teach
nothing; repeated documents get equal scores; if nothing is labelled, every score is 0.5; an empty table gives no
rows.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.text import text_slices
from fundlens.sources.storage import store

FOLDS = 5               # fold 0 is never learned from, fold 1 calibrates
PROJECTIONS = 512       # random Fourier features
RIDGE = 1e-3            # penalty per row, shared by all features
SEED = 20240701
BINS = 2000             # bins of raw scores from -0.5 to 1.5

# Kinds of characters whose shares describe a text, by their bytes; bytes beyond ASCII are a kind of their own.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:", b"!?", b"'\"()[]{}", b"#*$%&|<>=+/\\~^_@`-"]
KIND_OF_BYTE = np.zeros(256, np.uint8)
for _kind, _characters in enumerate(KINDS, 1):
    KIND_OF_BYTE[list(_characters)] = _kind
KIND_OF_BYTE[128:] = len(KINDS) + 1
N_STATISTICS = len(KINDS) + 5


def text_statistics(texts: pa.StringArray) -> np.ndarray:
    """One row of statistics per text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    raw = [text.encode() for text in texts.to_pylist()]
    kinds = KIND_OF_BYTE[np.frombuffer(b"".join(raw), np.uint8)]
    sizes = np.maximum(ends - starts, 1)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[ends] - sums[starts]

    blank = np.isin(kinds, (3, 4))
    word_starts = ~blank & np.concatenate([[True], blank[:-1]])[:len(blank)]
    n_words = np.maximum(count(word_starts), 1)
    packed = np.array([len(zlib.compress(text, 1)) for text in raw])
    columns = [np.log1p(ends - starts), np.log(np.maximum(count(~blank), 1) / n_words),
               np.log(packed / (sizes + 20.0)), np.log1p(n_words)]
    columns += [np.sqrt(count(kinds == kind) / sizes) for kind in range(1, len(KINDS) + 2)]
    return np.column_stack(columns)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            values = text_statistics(pc.fill_null(part["text"], ""))
            listed = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["fold"], listed], names=["doc_id", "fold", "statistics"])


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fold, statistics`` of every document."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(FOLDS)).cast("int")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", fold.alias("fold"), "text").mapInArrow(
        _measure, f"doc_id {kind}, fold int, statistics array<double>")


@dataclass
class QualityModel:
    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray | None = None       # of the random features and a constant
    curve: tuple[np.ndarray, np.ndarray] | None = None  # raw scores and the shares of good documents there

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel whose width is the root of the number of statistics."""
        random = np.random.default_rng(SEED)
        directions = random.normal(size=(N_STATISTICS, PROJECTIONS)) / np.sqrt(N_STATISTICS)
        shifts = random.uniform(0, 2 * np.pi, PROJECTIONS)
        scaled = np.clip((statistics - self.means) / self.spreads, -8, 8)
        return np.column_stack([np.sqrt(2 / PROJECTIONS) * np.cos(scaled @ directions + shifts), np.ones(len(scaled))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        if self.curve is None:
            return np.full(len(statistics), 0.5)
        return np.clip(np.interp(self.raw_scores(statistics), *self.curve), 0.0, 1.0)


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, N_STATISTICS))


def _normal_equations(model: QualityModel, rows: DataFrame) -> np.ndarray:
    """Sums of products of all features and the label, one matrix row per feature."""
    width = PROJECTIONS + 1

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for frame in frames:
            features = model.features(_matrix(frame["statistics"]))
            total += features.T @ np.column_stack([features, frame["good"]])
        yield pd.DataFrame({"row": np.arange(width), "sums": list(total)})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": frame["row"][:1], "sums": [np.sum(np.stack(frame["sums"].to_numpy()), axis=0)]})

    kind = "row int, sums array<double>"
    summed = rows.mapInPandas(partial, kind).groupBy("row").applyInPandas(add, kind)
    return np.array([row.sums for row in summed.orderBy("row").collect()])


def isotonic_curve(at: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve closest to the shares ``good / rows`` at the points ``at``: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for point, hits, count in zip(at, good, rows):
        blocks.append([point * count, hits, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums, hits, counts = np.array(blocks).T
    return sums / counts, hits / counts


def fit(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Model of ``labels`` (``doc_id, quality``) by the statistics of ``measured``."""
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("double").alias("good"))
    rows = store(measured.filter("fold != 0").join(known, "doc_id").select("fold", "statistics", "good"), "labelled")
    columns = [F.get("statistics", F.lit(at)) for at in range(N_STATISTICS)]
    figures = rows.agg(F.count(F.lit(1)), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not figures[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    means, spreads = np.array(figures[1:], float).reshape(2, -1)
    model = QualityModel(means, np.maximum(spreads, 1e-6))
    learn, calibrate = rows.filter("fold != 1"), rows.filter("fold = 1")
    sums = _normal_equations(model, learn)
    products, targets = sums[:, :-1], sums[:, -1]
    # The last feature is 1 in every row, so its product with itself is the number of rows.
    penalty = RIDGE * max(products[-1, -1], 1) / PROJECTIONS
    model.weights = np.linalg.solve(products + penalty * np.eye(len(products)), targets)

    @F.pandas_udf("int")
    def score_bin(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.clip((model.raw_scores(_matrix(statistics)) + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int32))

    bins = (calibrate.groupBy(score_bin("statistics").alias("bin"))
            .agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("rows")).orderBy("bin").toPandas())
    if len(bins):
        model.curve = isotonic_curve((bins["bin"].to_numpy() + 0.5) / BINS * 2 - 0.5, bins["good"].to_numpy(),
                                     bins["rows"].to_numpy())
    else:
        model.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` for every document; ``score`` is the chance that it is good."""
    measured = store(measure_documents(docs), "text_statistics")
    model = fit(measured, labels)

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_matrix(statistics)))

    return measured.select("doc_id", (F.col("fold") == 0).alias("held_out"), score("statistics").alias("score"))
