"""A quality classifier trained on two views of a document that teach each other.

One view reads the text's characters, the other only what is known about the
page: its source, language, length and layout. Both start from the labelled
documents. In each round both score all unlabelled documents. Either view labels
those it is surest of, and the other view learns from them. Spark sums up what
there is to learn, so nothing but these sums reaches the driver. The views'
scores are calibrated on labelled documents kept aside, combined, and given to
every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.hashing import slices
from tickerlens.llm.tables import read, stored
from tickerlens.operators.shipping import ship_package

#: The classifiers are fitted on at most so many labelled documents. They teach each other on all others.
SAMPLE = 6000
ROUNDS = 3
#: In each round a view labels this share more of the unlabelled documents.
TAUGHT_SHARE = 0.1
#: All documents that a view is taught count as much as this share of the labelled ones.
TAUGHT_WEIGHT = 0.5
#: Log odds are counted in steps of 1 / SCORE_STEPS up to SCORE_LIMIT to find the surest documents.
SCORE_STEPS, SCORE_LIMIT = 64, 30
TRIGRAM_BITS = 9
SOURCES, LANGUAGES = 64, 16

_UPPER, _DIGIT, _MARK, _BLANK = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def features(text: pa.Array, source: pa.Array, lang: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text view (shares of hashed character trigrams) and the page view of each document."""
    content, layout = [], []
    for _, _, data, offsets in slices(text):
        n, docs = len(data), len(offsets) - 1
        length = np.diff(offsets)
        owner = np.repeat(np.arange(docs, dtype=np.int64), length)
        code = data.astype(np.uint32)
        code[: n - 1] |= data[1:].astype(np.uint32) << 8
        code[: max(n - 2, 0)] |= data[2:].astype(np.uint32) << 16
        code = (code * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)
        counts = np.bincount((owner << TRIGRAM_BITS) + code, minlength=docs << TRIGRAM_BITS).reshape(docs, -1)
        share = counts / np.maximum(length, 1)[:, None]
        peaks = np.stack([share.max(1), np.sqrt((share ** 2).sum(1))], 1)
        content.append(np.concatenate([np.sqrt(share), peaks], 1).astype(np.float32))
        per_doc = lambda kind: np.bincount(owner[kind[data]], minlength=docs)
        lines = np.bincount(owner[data == 10], minlength=docs) + 1
        size = np.maximum(length, 1)
        layout.append(np.stack([np.log1p(length), np.log1p(lines), np.log1p(length / lines),
                                *(np.sqrt(per_doc(k) / size) for k in (_UPPER, _DIGIT, _MARK, _BLANK))], 1).astype(np.float32))
    place = lambda values, width: np.eye(width, dtype=np.float32)[
        [zlib.crc32((v or "").encode()) % width for v in values.to_pylist()]].reshape(len(values), width)
    empty = lambda width: np.zeros((0, width), np.float32)
    page = np.concatenate(layout) if layout else empty(7)
    return (np.concatenate(content) if content else empty((1 << TRIGRAM_BITS) + 2),
            np.concatenate([page, place(source, SOURCES), place(lang, LANGUAGES)], 1))


@dataclass
class Taught:
    """What many documents teach a classifier: a quadratic bound of their loss around ``weight``."""

    weight: np.ndarray
    slope: np.ndarray
    curve: np.ndarray


@dataclass
class Logistic:
    """A ridge-penalised logistic regression on standardised columns."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, taught: Taught | None = None, penalty: float = 1.0, steps: int = 15) -> "Logistic":
        """Fit rows with their labels, together with what other documents teach."""
        model = Logistic(x.mean(0), x.std(0) + 1e-3, np.zeros(x.shape[1] + 1))
        z = model.standard(x)
        ridge = np.full(z.shape[1], penalty)
        ridge[-1] = 1e-6
        w = model.weight
        for _ in range(steps):
            p = chance(z @ w)
            curve = (z * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ z + np.diag(ridge)
            slope = z.T @ (y - p) - ridge * w
            if taught:
                curve += taught.curve
                slope -= taught.slope + taught.curve @ (w - taught.weight)
            step = np.linalg.solve(curve, slope)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        return model

    def standard(self, x: np.ndarray) -> np.ndarray:
        """Standardised columns and a constant one."""
        return np.concatenate([(x - self.mean) / self.scale, np.ones((len(x), 1))], 1).astype(np.float64)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weight[:-1] + self.weight[-1]


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Views:
    """Both fitted views and the model that calibrates and combines their scores."""

    content: Logistic
    page: Logistic
    both: Logistic

    def scores(self, content: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = self.content.logit(content), self.page.logit(page)
        return a, b, chance(self.both.logit(np.stack([a, b], 1)))


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and both views of each document, as bytes of 16-bit floats."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = features(*(batch.column(c) for c in ("text", "source", "lang")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([row.tobytes() for row in v.astype(np.float16)], pa.binary()) for v in views)],
                ["doc_id", "content", "page"])

    return _viewed(docs).where("text is not null and doc_id is not null").mapInArrow(pack, "doc_id long, content binary, page binary")


def _unpacked(values: Iterable[bytes]) -> np.ndarray:
    rows = list(values)
    return np.frombuffer(b"".join(rows), np.float16).reshape(len(rows), -1).astype(np.float32)


def _steps(model: Logistic, x: np.ndarray) -> np.ndarray:
    """Log odds in whole steps."""
    return np.rint(np.clip(model.logit(x), -SCORE_LIMIT, SCORE_LIMIT) * SCORE_STEPS).astype(np.int64)


def surest(counts: dict[int, int], share: float, good: float) -> tuple[int, int]:
    """Up to which score documents are surely bad and from which they are surely good.

    ``counts`` has the number of documents at each score. About ``share`` of all
    lie outside the two, bad and good ones in the proportion of the labels.
    """
    score = np.array(sorted(counts))
    below = np.cumsum([counts[k] for k in score])
    low = score[np.searchsorted(below, share * (1 - good) * below[-1])]
    high = score[min(np.searchsorted(below, (1 - share * good) * below[-1]), len(score) - 1)]
    return int(low), int(high)


def _teach(pool: DataFrame, models: list[Logistic], share: float, good: float, weight: float) -> list[Taught | None]:
    """What each view learns from the documents that the other one is surest of; None if there are none.

    Two passes over all unlabelled documents: the first counts scores to find
    the surest, the second sums up their slopes and curvatures.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, name in enumerate(("content", "page")):
                step, n = np.unique(_steps(models[k], _unpacked(batch.column(name).to_pylist())), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(step), k)), pa.array(step), pa.array(n)], ["view", "step", "n"])

    # At most 2 * SCORE_STEPS * SCORE_LIMIT + 1 rows for each view.
    counts: list[dict[int, int]] = [{}, {}]
    for view, step, n in pool.mapInArrow(score, "view long, step long, n long").groupBy("view", "step").agg(F.sum("n")).collect():
        counts[view][step] = n
    if not counts[0]:
        return [None, None]
    cuts = [surest(c, share, good) for c in counts]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each view a table of its sums, by rows: curvature, slope and number of documents."""
        total = [np.zeros((len(m.weight), len(m.weight) + 2)) for m in models]
        for batch in batches:
            views = [_unpacked(batch.column(c).to_pylist()) for c in ("content", "page")]
            for k, model in enumerate(models):
                low, high = cuts[1 - k]
                step = _steps(models[1 - k], views[1 - k])
                sure = ((step <= low) | (step >= high)) & (low < high)
                z = model.standard(views[k][sure])
                total[k][:, :-2] += z.T @ z / 4
                total[k][:, -2] += z.T @ (chance(z @ model.weight) - (step[sure] >= high))
                total[k][:, -1] += sure.sum()
        for k, table in enumerate(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table)) * 2 + k), pa.array([row.tobytes() for row in table], pa.binary())],
                                             ["place", "part"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, part in zip(batch.column("place").to_pylist(), batch.column("part").to_pylist()):
                total[place] = total.get(place, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([row.tobytes() for row in total.values()], pa.binary())],
                                         ["place", "part"])

    # One row for each column of the two views.
    schema = "place long, part binary"
    rows = sorted(pool.mapInArrow(sums, schema).repartition("place").mapInArrow(added, schema).collect())
    taught: list[Taught | None] = []
    for k, model in enumerate(models):
        table = np.stack([np.frombuffer(part) for place, part in rows if place % 2 == k])
        each = weight / max(table[0, -1], 1)
        taught.append(Taught(model.weight, table[:, -2] * each, table[:, :-2] * each) if table[0, -1] else None)
    return taught


def fitted_views(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS) -> Views | None:
    """Fit the classifier on at most ``sample`` labelled documents, picked by a hash of doc_id, and all unlabelled ones.

    Returns None if a class has too few labels.
    """
    ship_package()
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = (docs.select(F.col("doc_id").cast("long")).where("text is not null").join(known, "doc_id")
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` documents, and rows that repeat them.
    found = (
        _packed(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).dropDuplicates(["doc_id"])
        .join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    )
    quality = found["quality"].to_numpy()
    aside = np.arange(len(found)) % 4 == 0
    if any((quality[part] == k).sum() < 2 for part in (aside, ~aside) for k in (0, 1)):
        return None
    views = [_unpacked(found[c]) for c in ("content", "page")]
    fit = lambda taught: [Logistic.fit(x[~aside], quality[~aside], t) for x, t in zip(views, taught)]
    models = fit([None, None])
    pool = stored(_packed(docs).join(known, "doc_id", "left_anti"), "unlabelled")
    for turn in range(rounds):
        models = fit(_teach(pool, models, TAUGHT_SHARE * (turn + 1), quality[~aside].mean(), TAUGHT_WEIGHT * (~aside).sum()))
    seen = np.stack([m.logit(x[aside]) for m, x in zip(models, views)], 1)
    return Views(*models, Logistic.fit(seen, quality[aside]))


def _viewed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("text", "source", "lang")])


def _scored(views: Views | None) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
    def scores(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        if views is None:
            return tuple(np.zeros(batch.num_rows) for _ in range(2)) + (np.ones(batch.num_rows),)
        return views.scores(*features(*(batch.column(c).cast(pa.string()) for c in ("text", "source", "lang"))))
    return scores


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, text_score, page_score (log odds), quality (0 to 1) and kept (at least 0.5).

    Null and empty texts are scored by their page alone. Without enough labels
    of both kinds nothing can be learnt: every document has quality 1 and stays.
    Rows that repeat a doc_id are each scored by their own text; a doc_id with
    contrary labels counts as bad.
    """
    scores = _scored(fitted_views(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, page, quality = (x.astype(np.float64) for x in scores(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (text, page, quality, quality >= 0.5))],
                                             ["doc_id", "text_score", "page_score", "quality", "kept"])

    return _viewed(docs).mapInArrow(score, "doc_id long, text_score double, page_score double, quality double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    scores = _scored(fitted_views(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch)[2] >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
