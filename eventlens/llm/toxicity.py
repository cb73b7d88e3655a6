"""Toxicity scores from a small convolutional text classifier.

Words are hashed into buckets with an embedding each; filters over one, two and
three neighbouring words are max-pooled over the whole text and feed a logistic
layer. The network learns from all labelled documents outside the held-out fold.
In each epoch every task trains a copy on its documents with numpy, and the changes
that the tasks made are averaged. One decision threshold per language, guessed from
function words in the text itself, is calibrated on a third of the documents and
moved to a score of one half.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.llm import tables
from eventlens.llm.words import IS_MARK, blocks, text_buffers, word_hashes

# Frequent words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the and of to that with for was is this",
    "de": "der die und den von zu das mit dem nicht",
    "fr": "le les et des du une est dans pour qui",
    "es": "el los que y las por con para una del",
}
_LANGUAGES = list(FUNCTION_WORDS)
LOGIT_STEPS = 256  # to a unit, when logits are counted for the thresholds
CHUNK = 1 << 14  # parameters in a row, when changes are averaged
BUCKET_BYTES = 3  # of a word's bucket, when documents are stored for training
_MARKERS = [word_hashes(pa.array([words]), IS_MARK)[0] for words in FUNCTION_WORDS.values()]


@dataclass
class Settings:
    task_documents: int = 4000  # that a task trains its copy of the network on, about
    buckets: int = 1 << 17      # 1 << 24 at most
    size: int = 8               # of an embedding
    filters: int = 8            # of each width
    widths: tuple[int, ...] = (1, 2, 3)
    epochs: int = 6
    least_documents: int = 5    # with a word, for its bucket to be used
    rate: float = 0.02
    seed: int = 5


def _guessed_languages(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The language whose function words each text has most of, by number."""
    languages = np.full(len(firsts) - 1, len(_LANGUAGES))
    full = np.flatnonzero(np.diff(firsts))
    if len(full):
        markers = np.stack([np.add.reduceat(np.isin(hashes, m), firsts[full], dtype=np.int64) for m in _MARKERS])
        languages[full] = np.where(markers.max(0) > 0, markers.argmax(0), len(_LANGUAGES))
    return languages


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Embeddings, filters and the logistic layer; all parameters are arrays."""

    def __init__(self, settings: Settings) -> None:
        self.s = settings
        rng = np.random.default_rng(settings.seed)
        d, f = settings.size, settings.filters
        self.embeddings = np.zeros((settings.buckets, d), np.float32)
        self.kernels = [rng.normal(0, 0.3 / np.sqrt(w), (w, d, f)).astype(np.float32)
                        for w in settings.widths]
        self.biases = [np.zeros(f, np.float32) for _ in settings.widths]
        self.out = rng.normal(0, 0.3, f * len(settings.widths)).astype(np.float32)
        self.prior = np.zeros(1, np.float32)
        self.thresholds = np.zeros(len(_LANGUAGES) + 1, np.float32)  # as logits
        # Squared gradients so far, which slow each parameter's steps down.
        self.squares = [np.zeros(settings.buckets, np.float32),
                        *(np.full(x.shape, 1e-2, np.float32) for x in self._small())]

    def _small(self) -> list[np.ndarray]:
        return [self.out, self.prior, *self.kernels, *self.biases]

    def learned(self) -> list[np.ndarray]:
        """All arrays that training changes."""
        return [self.embeddings, *self._small(), *self.squares]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.s.buckets)).astype(np.int64)

    # Training, one document at a time.

    def start(self, seen: np.ndarray, totals: np.ndarray) -> None:
        """Give the buckets of common words small embeddings that lean to a class.

        ``seen`` has the number of documents of each class with a word of each bucket,
        ``totals`` that of all documents of each class.
        """
        rng = np.random.default_rng(self.s.seed + 1)
        used = seen.sum(0) >= self.s.least_documents
        lean = np.log((seen[1] + 0.5) / totals[1]) - np.log((seen[0] + 0.5) / totals[0])
        self.embeddings[used] = rng.normal(0, 0.05, (int(used.sum()), self.s.size))
        self.embeddings[used, 0] += 0.5 * lean[used]
        self.used, self.totals = used, totals
        self.weights = totals.sum() / (2 * totals)

    def _step(self, words: np.ndarray, label: int) -> None:
        rows_squared, out_squared, prior_squared, *others = self.squares
        n, reach = len(words), max(self.s.widths)
        x = np.zeros((n + reach - 1, self.s.size), np.float32)
        x[:n] = self.embeddings[words]
        pooled, places = [], []
        for kernel, bias in zip(self.kernels, self.biases):
            made = sum(x[k:k + n] @ kernel[k] for k in range(len(kernel)))
            at = made.argmax(0)
            places.append(at)
            pooled.append(made[at, np.arange(len(at))] + bias)
        hidden = np.maximum(np.concatenate(pooled), 0)
        error = self.weights[label] * (_sigmoid(hidden @ self.out + self.prior[0]) - label)
        back = np.where(hidden > 0, error * self.out, 0).astype(np.float32)
        self._move(self.out, error * hidden + 1e-4 * self.out, out_squared)
        self._move(self.prior, np.array([error]), prior_squared)
        f = self.s.filters
        for i, (kernel, at) in enumerate(zip(self.kernels, places)):
            grad = back[i * f:(i + 1) * f]
            if not grad.any():
                continue
            change = np.stack([(x[at + k] * grad[:, None]).T for k in range(len(kernel))])
            for k in range(len(kernel)):
                inside = at + k < n
                rows = words[at[inside] + k]
                delta = (kernel[k] * grad).T[inside] * self.used[rows][:, None]
                np.add.at(rows_squared, rows, (delta ** 2).mean(1))
                np.add.at(self.embeddings, rows, -self.s.rate * delta
                          / np.sqrt(rows_squared[rows] + 1e-3)[:, None])
            self._move(kernel, change, others[i])
            self._move(self.biases[i], grad, others[len(self.kernels) + i])

    def _move(self, values: np.ndarray, grad: np.ndarray, squared: np.ndarray) -> None:
        squared += grad ** 2
        values -= self.s.rate * grad / np.sqrt(squared)

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epoch: int) -> None:
        """Take each document once, in an order of its own in each epoch."""
        for i in np.random.default_rng((self.s.seed + 2, epoch)).permutation(len(documents)):
            if len(documents[i]):
                self._step(documents[i], int(labels[i]))

    # Scoring, many documents at a time.

    def logits(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Uncalibrated logit of every whole text, given the buckets of its words."""
        rows = len(firsts) - 1
        # A text without words scores like one of unknown words only.
        none = np.maximum(np.concatenate(self.biases), 0) @ self.out + self.prior[0]
        logits = np.full(rows, none, np.float32)
        full = np.flatnonzero(np.diff(firsts))
        if not len(full):
            return logits
        starts, ends = firsts[full], firsts[full + 1]
        x = np.ascontiguousarray(self.embeddings[words].T)
        hidden = []
        for kernel, bias in zip(self.kernels, self.biases):
            made = kernel[0].T @ x
            for k in range(1, len(kernel)):
                later = kernel[k].T @ x[:, k:]
                for gap in range(1, k + 1):  # windows end with their document
                    last = ends - gap
                    last = last[(last >= 0) & (last < later.shape[1])]
                    later[:, last] = 0
                made[:, :later.shape[1]] += later
            hidden.append(np.maximum(np.maximum.reduceat(made, starts, axis=1) + bias[:, None], 0))
        logits[full] = self.out @ np.concatenate(hidden) + self.prior[0]
        return logits

    def calibrate(self, counts: np.ndarray) -> None:
        """Set each language's threshold to the one with the best F1 score.

        Rows of ``counts``: language, logit in steps, documents, toxic ones among them.
        """
        overall = _best_threshold(counts)
        for k in range(len(self.thresholds)):
            own = counts[counts[:, 0] == k]
            enough = min(own[:, 3].sum(), (own[:, 2] - own[:, 3]).sum()) >= 20
            self.thresholds[k] = _best_threshold(own) if enough else overall

    def scores(self, texts: pa.Array) -> np.ndarray:
        made = []
        _, offsets = text_buffers(texts)
        for row, end in blocks(offsets):
            hashes, firsts = word_hashes(texts[row:end], IS_MARK)
            logits = self.logits(self.buckets(hashes), firsts)
            made.append(_sigmoid(logits.astype(np.float64) - self.thresholds[_guessed_languages(hashes, firsts)]))
        return np.concatenate(made) if made else np.zeros(0)


def _best_threshold(counts: np.ndarray) -> float:
    """Middle of the gap between logits that gives the highest F1 score."""
    steps, place = np.unique(-counts[:, 1], return_inverse=True)
    every, toxic = (np.bincount(place, counts[:, k], len(steps)) for k in (2, 3))
    if not toxic.any() or (toxic == every).all():
        return 0.0
    ranked = -steps / LOGIT_STEPS
    best = int((2 * toxic.cumsum() / (every.cumsum() + toxic.sum())).argmax())
    after = ranked[best + 1] if best + 1 < len(ranked) else ranked[best] - 1
    return float((ranked[best] + after) / 2)


def _word_counts(rows: DataFrame, network: Network) -> np.ndarray:
    """Documents of each class with a word of each bucket."""
    buckets = network.s.buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, buckets), np.int64)
        for documents, labels in _documents(batches):
            for words, label in zip(documents, labels):
                seen[label, np.unique(words)] += 1
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])],
                                         ["bucket", "clean", "toxic"])

    found = (rows.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())  # a row for each bucket at most
    seen = np.zeros((2, buckets))
    seen[:, found["bucket"].to_numpy()] = found["clean"].to_numpy(), found["toxic"].to_numpy()
    return seen


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows, with a bounded length of ``column`` at a time."""
    for batch in batches:
        _, offsets = text_buffers(batch[column])
        for row, end in blocks(offsets):
            yield batch.slice(row, end - row)


def _word_buckets(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, words, language``: all that training needs of a text, in less room than the text."""
    buckets = network.s.buckets

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "text"):
            hashes, firsts = word_hashes(part["text"], IS_MARK)
            low = (hashes % np.uint64(buckets)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :BUCKET_BYTES]
            ends = (firsts * BUCKET_BYTES).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(low.tobytes())])
            yield pa.RecordBatch.from_arrays([part["doc_id"], words, pa.array(_guessed_languages(hashes, firsts))],
                                             ["doc_id", "words", "language"])

    texts = docs.select("doc_id", tables.text_of("text").alias("text"))
    return texts.mapInArrow(read, texts.select("doc_id").schema.add("words", "binary").add("language", "long"))


def _unpacked(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words of all rows, and the number of words before each row."""
    data, offsets = text_buffers(words)
    whole = np.zeros((len(data) // BUCKET_BYTES, 4), np.uint8)
    whole[:, :BUCKET_BYTES] = data.reshape(-1, BUCKET_BYTES)
    return whole.view("<i4").ravel(), offsets // BUCKET_BYTES


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The buckets of each document's words, and the labels."""
    for part in _parts(batches, "words"):
        words, firsts = _unpacked(part["words"])
        yield np.split(words, firsts[1:-1]), part["toxic"].to_numpy()


def _fit_epoch(rows: DataFrame, network: Network, epoch: int) -> None:
    """Train a copy of the network in each task, and average what the tasks changed."""
    shared = tables.broadcast_value(rows.sparkSession, network)

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        parts = list(_documents(batches))
        if not parts:
            return
        own.fit([words for documents, _ in parts for words in documents], np.concatenate([x for _, x in parts]), epoch)
        moved = np.concatenate([(a - b).ravel() for a, b in zip(own.learned(), shared.value.learned())])
        for k in range(0, len(moved), CHUNK):
            at = k + np.flatnonzero(moved[k:k + CHUNK])
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(moved[at], pa.float64())], ["at", "change"])

    # A parameter that only some tasks changed moves by their average. There is a row for each parameter at most.
    mean = rows.mapInArrow(changes, "at long, change double").groupBy("at").agg(F.avg("change").alias("change")).toArrow()
    total = np.zeros(sum(x.size for x in network.learned()), np.float32)
    total[mean["at"].to_numpy()] = mean["change"].to_numpy()
    first = 0
    for values in network.learned():
        values += total[first:first + values.size].reshape(values.shape)
        first += values.size


def _logit_counts(rows: DataFrame, network: Network) -> np.ndarray:
    """Documents and toxic ones by language and logit, for :meth:`Network.calibrate`."""
    shared = tables.broadcast_value(rows.sparkSession, network)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "words"):
            logits = shared.value.logits(*_unpacked(part["words"]))
            steps = np.round(np.clip(logits, -30, 30) * LOGIT_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part["language"], pa.array(steps), part["toxic"]],
                                             ["language", "step", "toxic"])

    counts = (rows.mapInArrow(count, "language long, step long, toxic long").groupBy("language", "step")
              .agg(F.count("*").alias("documents"), F.sum("toxic").alias("toxic")).toArrow())
    return np.stack([column.to_numpy() for column in counts.columns], axis=1)


def train(docs: DataFrame, labels: DataFrame, settings: Settings | None = None,
          folds: int = 5) -> Network:
    """Fit a network to all labelled documents outside the held-out fold.

    ``labels`` has ``doc_id, toxic``. Rows whose id's CRC-32 is divisible by
    ``folds`` are held out, null labels and ids ignored. A third of the documents,
    chosen by a hash of the id, sets the thresholds. Without both labels every text
    gets the same score.
    """
    network = Network(settings or Settings())
    with storage.shuffle_files_removed(docs.sparkSession):
        _train(docs, labels, network, folds)
    return network


def _train(docs: DataFrame, labels: DataFrame, network: Network, folds: int) -> None:
    learned = tables.remainder("doc_id", folds) != 0
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    docs = docs.where(F.col("doc_id").isNotNull() & learned)
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & learned)
             .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")))
    totals = np.zeros(2)
    for r in docs.select("doc_id").where(~aside).join(known, "doc_id").groupBy("toxic").count().collect():
        totals[r.toxic] = r["count"]
    if not totals.all():
        return
    # Documents move once, and meet their labels in the tasks that train on them. A join would
    # choose a number of tasks of its own.
    tasks = int(-(-totals.sum() // network.s.task_documents))
    rows = (_word_buckets(docs, network).unionByName(known, allowMissingColumns=True).repartition(tasks, "doc_id")
            .withColumn("toxic", F.max("toxic").over(Window.partitionBy("doc_id")))
            .where("words is not null and toxic is not null").sortWithinPartitions("doc_id", "words")
            .select(aside.alias("aside"), "words", "language", "toxic")
            .persist(StorageLevel.DISK_ONLY))
    own = rows.where("not aside").select("words", "toxic")
    network.start(_word_counts(own, network), totals)
    for epoch in range(network.s.epochs):
        _fit_epoch(own, network, epoch)
    network.calibrate(_logit_counts(rows.where("aside"), network))
    rows.unpersist()


def score(docs: DataFrame, network: Network, text: str = "text", into: str = "score") -> DataFrame:
    """Add the score of every whole text, 0 to 1; null and empty texts get one too.

    Only the text counts, so repeated rows repeat their score. A column already
    called ``into`` is replaced.
    """
    shared = tables.broadcast_value(docs.sparkSession, network)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return docs.withColumn(into, scores(tables.text_of(text)))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = tables.read(spark, tables_dir, "documents")
    network = train(docs, tables.read(spark, tables_dir, "labels"))
    return (score(docs.select("doc_id", "text"), network)
            .select("doc_id", (tables.remainder("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns.

    Null and empty texts are scored like others. Repeated rows stay or go together.
    """
    toxicity, = tables.unused(docs, "toxicity")
    return score(docs, train(docs, labels), into=toxicity).where(F.col(toxicity) < 0.5).drop(toxicity)
