"""Language identification from averaged subword embeddings.

Byte n-grams of a text are hashed to buckets, each bucket has an embedding, and a linear
softmax reads the mean embedding.  Both are trained by stochastic gradient descent on a
bounded sample of labelled texts (``per_language`` of each label, about that many).
A fifth of the sample calibrates the confidence and the rejection thresholds: a text is
accepted if its confidence is above that of the least confident ``LOST`` of the right predictions
for its language.  So nearly all texts in a learnt language pass, while other languages and random
letters mostly don't.  With fewer than two languages there is nothing to compare, and every text
with a letter is accepted.

Null texts and texts without a letter get ``und`` and score 0 and are rejected.  Rows
without a label are never learnt from.  Without any labelled row, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import slices, utf8, binary_parts

BUCKETS = 1 << 15
ORDERS = (1, 2, 3, 4)
UNKNOWN = "und"
LOST = 0.005
PREDICTED = "struct<lang: string, score: double, accepted: boolean>"
# Letters in lower case; ASCII digits, signs and white space all count as a word edge.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint32)


def bucket_arrays(data: np.ndarray) -> list[np.ndarray]:
    """For each n-gram order, the bucket of the n-gram that starts at each byte."""
    codes, out, value = _FOLD[data], [], np.zeros(len(data), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        if len(data) < order:
            break
        value = value[:len(data) - order + 1] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
        if order in ORDERS:
            out.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15))
    return out


@dataclass
class LanguageModel:
    labels: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    thresholds: np.ndarray | None = None

    def __post_init__(self):
        if self.thresholds is None:
            self.thresholds = np.zeros(len(self.labels))

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        """Calibrated probabilities from the mean bucket scores of some texts."""
        scores = means / self.temperature
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def bucket_scores(self) -> np.ndarray:
        """The softmax is linear, so the mean embedding's scores are the mean of these."""
        return (self.embeddings @ self.weights).astype(np.float32)


def mean_scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean bucket scores of consecutive texts; n-grams don't cross their ends."""
    total, count = np.zeros((len(offsets) - 1, table.shape[1])), np.zeros(len(offsets) - 1)
    for a, b in slices(np.diff(offsets), 1 << 18):
        base = offsets[a]
        for order, ids in zip(ORDERS, bucket_arrays(data[base:offsets[b]]), strict=False):
            starts = offsets[a:b] - base
            ends = np.maximum(offsets[a + 1:b + 1] - base - order + 1, starts)
            some = np.flatnonzero(ends > starts)
            if len(some):
                cuts = np.stack([starts[some], np.minimum(ends[some], len(ids) - 1)], 1).ravel()
                sums = np.add.reduceat(table[ids], cuts, axis=0, dtype=np.float64)[::2]
                whole = ends[some] == len(ids)  # the last range lacks its last n-gram
                sums[whole] += table[ids[-1]] * (starts[some] < len(ids) - 1)[whole, None]
                total[a + some] += sums
                count[a + some] += (ends - starts)[some]
    return total / np.maximum(count, 1)[:, None]


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 16, epochs: int = 6,
          rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on (label, buckets, shares) examples, then calibrate."""
    rng = np.random.default_rng(seed)
    labels = sorted({label for label, _, _ in examples})
    model = LanguageModel(labels, rng.normal(0, 0.1, (BUCKETS, dimensions)),
                          rng.normal(0, 0.3, (dimensions, len(labels))))
    if len(labels) < 2:
        return model
    order = rng.permutation(len(examples))
    held, learnt = order[:len(order) // 5], order[len(order) // 5:]
    squares_e, squares_w = np.full(model.embeddings.shape, 1e-8), np.full(model.weights.shape, 1e-8)
    target = {label: np.eye(len(labels))[i] for i, label in enumerate(labels)}
    for _ in range(epochs):
        for i in rng.permutation(learnt):
            label, ids, share = examples[i]
            mean = share @ model.embeddings[ids]
            slope = model.probabilities((mean @ model.weights)[None])[0] - target[label]
            change_e, change_w = np.outer(share, model.weights @ slope), np.outer(mean, slope)
            squares_e[ids] += change_e ** 2
            squares_w += change_w ** 2
            model.embeddings[ids] -= rate * change_e / np.sqrt(squares_e[ids])
            model.weights -= rate * change_w / np.sqrt(squares_w)
    if len(held):
        _calibrate(model, [examples[i] for i in held])
    return model


def _calibrate(model: LanguageModel, held: list) -> None:
    """Temperature by likelihood; for each language, the threshold that rejects ``LOST`` of its right predictions."""
    table = model.bucket_scores()
    means = np.array([share @ table[ids] for _, ids, share in held])
    truth = np.array([model.labels.index(label) for label, _, _ in held])
    rows = np.arange(len(held))

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(means)[rows, truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    found = model.probabilities(means)
    best, right = found.max(axis=1), found.argmax(axis=1) == truth
    # A language without a right prediction takes the threshold of all; without any, nothing is accepted.
    model.thresholds[:] = np.quantile(best[right], LOST, method="lower") if right.any() else np.inf
    for i in np.unique(truth[right]):
        model.thresholds[i] = np.quantile(best[right & (truth == i)], LOST, method="lower")


def labelled_examples(df: DataFrame, per_language: int, text: str, label: str) -> list:
    """Hashed n-gram shares of the sampled texts, once for the whole text and once for an excerpt.

    Copies count once, so they neither keep a language's other texts out nor enlarge the sample.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(F.countDistinct(F.xxhash64(text))).collect()}
    if not counts:
        return []
    part = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / F.lit(float(1 << 30))
    schema = pa.schema([("label", pa.string()), ("ids", pa.binary()), ("share", pa.binary())])

    def shares(batches):
        for rows in batches:
            out = []
            for name, data in zip(rows["label"].to_pylist(), rows["text"].to_pylist(), strict=True):
                data = np.frombuffer(data, np.uint8)
                middle = len(data) // 2
                for piece in (data, data[middle:middle + 48]):
                    if len(piece):
                        ids, n = np.unique(np.concatenate(bucket_arrays(piece)), return_counts=True)
                        out.append((name, ids.astype("<u2").tobytes(), (n / n.sum()).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                              zip(list(zip(*out, strict=True)) or [[]] * 3, schema, strict=True)],
                                             schema=schema)

    found = rows.where(draw < part[F.col(label)]).select(F.col(label).alias("label"), utf8(text).alias("text")) \
        .distinct().mapInArrow(shares, "label string, ids binary, share binary").collect()
    return [(r.label, np.frombuffer(r.ids, "<u2"), np.frombuffer(r.share, "<f4"))
            for r in sorted(found)]


def learn(df: DataFrame, per_language: int = 800, text: str = "text", label: str = "lang") -> LanguageModel:
    """Train on about ``per_language`` distinct texts of each label, drawn by a hash of the text."""
    return train(labelled_examples(df, per_language, text, label))


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column with the language, its probability and whether it is accepted."""
    shared = df.sparkSession.sparkContext.broadcast((model, model.bucket_scores()))

    @F.arrow_udf(PREDICTED)
    def predicted(texts: pa.Array) -> pa.Array:
        model, table = shared.value
        data, offsets = binary_parts(texts)
        accepted = np.array([bool(model.labels) and any(map(str.isalpha, t.as_py().decode("utf-8", "replace")))
                             for t in texts], bool)
        if not len(accepted) or not model.labels:
            names, score = [UNKNOWN] * len(accepted), np.zeros(len(accepted))
        else:
            found = model.probabilities(mean_scores(data, offsets, table))
            best = found.argmax(axis=1)
            names = np.where(accepted, np.array(model.labels, object)[best], UNKNOWN).tolist()
            score = np.where(accepted, found.max(axis=1), 0.0)
            accepted &= score >= model.thresholds[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64()),
                                           pa.array(accepted)], ["lang", "score", "accepted"])

    return predicted(utf8(text))
