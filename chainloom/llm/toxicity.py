"""A convolutional toxicity classifier, trained in numpy.

Each word is the sum of two hashed embeddings, of the whole word and of its
first bytes. Filters over one, two and three words run along the text, the
greatest value of each filter goes into a logistic output, and training moves
filters and embeddings at the places that gave those values. All labelled
documents take part: they are dealt into parts, each part is trained on by a
task of its own, and after each round the models of the parts are averaged.
Thresholds on the score are set for each language from the training rows; the
score itself sees nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.words import chunks, flat_texts, span_hashes, word_spans
from chainloom.session import discard, materialize

BUCKETS = 1 << 15
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIX = 5
#: Words of the labelled documents that are trained on together, about 16 MB of text.
PART_WORDS = 5 << 19
#: How often the models of all parts are averaged.
ROUNDS = 2
#: In each round a part is gone through until all documents count this many together, but at most six times.
ROUND_TEXTS = 36000
#: What the output adds before training: texts without any hit score 0.12.
FIRST_BIAS = -2.0


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows for each word, without the punctuation at its ends, and the bounds of each text's words."""
    starts, ends, bounds = word_spans(data, offsets)
    mark = (data < 128) & ~((data | 32 >= 97) & (data | 32 <= 122)) & ~((data >= 48) & (data <= 57))
    for _ in range(3):
        starts = starts + (mark[np.minimum(starts, len(data) - 1)] & (ends - starts > 1))
        ends = ends - (mark[ends - 1] & (ends - starts > 1))
    whole = span_hashes(data, starts, ends, lower=True) % np.uint64(BUCKETS)
    head = span_hashes(data, starts, np.minimum(ends, starts + PREFIX), lower=True) % np.uint64(BUCKETS)
    return np.stack([whole.astype(np.int32), head.astype(np.int32) + BUCKETS], axis=1), bounds


def pack_words(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """:func:`word_buckets` as one binary value for each text, four bytes a word."""
    offsets = (bounds * 4).astype(np.int32)
    data = (rows % BUCKETS).astype(np.uint16)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def unpack_words(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows and bounds that :func:`pack_words` was given."""
    data, offsets = flat_texts(packed)
    return data.view(np.uint16).reshape(-1, 2).astype(np.int32) + np.array([0, BUCKETS], np.int32), offsets // 4


@dataclass
class Model:
    """Embeddings ``[2 * BUCKETS, SIZE]``, filters per width ``[width, SIZE, FILTERS]`` and the output layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float

    def tables(self) -> list[list[np.ndarray]]:
        """Every embedding times every slice of the filters: convolution is then a sum of rows."""
        return [[self.embeddings @ part for part in parts] for parts in self.filters]


def blank_weights() -> np.ndarray:
    """The weights of a model that finds nothing: all texts get the same low score."""
    weights = np.zeros((2 * BUCKETS + sum(WIDTHS) * SIZE + len(WIDTHS) + 1, FILTERS), np.float32)
    weights[-1, 0] = FIRST_BIAS
    return weights


def model_of(weights: np.ndarray) -> Model:
    """The model whose embeddings, filters, output layer and bias stand below each other in ``weights``; all but the bias are views."""
    edges = 2 * BUCKETS + SIZE * np.cumsum([0, *WIDTHS])
    filters = [weights[a:b].reshape(-1, SIZE, FILTERS) for a, b in zip(edges[:-1], edges[1:])]
    return Model(weights[: 2 * BUCKETS], filters, weights[edges[-1] : -1].reshape(-1), float(weights[-1, 0]))


def pooled(
    rows: np.ndarray, bounds: np.ndarray, tables: list[list[np.ndarray]], find: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The greatest value of each filter in each text, at least 0, and if wanted the word where it begins (-1 for none)."""
    texts = len(bounds) - 1
    values = np.zeros((texts, len(tables) * FILTERS), np.float32)
    places = np.full(values.shape, -1)
    counts = np.diff(bounds)
    for k, parts in enumerate(tables):
        width = len(parts)
        full = np.flatnonzero(counts >= width)
        if not len(full):
            continue
        n = len(rows) - width + 1
        sums = np.zeros((n, FILTERS), np.float32)
        for shift, part in enumerate(parts):
            at = rows[shift : shift + n]
            sums += part[at[:, 0]]
            sums += part[at[:, 1]]
        # Windows that run over the end of their text do not count.
        for back in range(1, width):
            over = bounds[1:-1] - back
            sums[over[(over >= 0) & (over < n)]] = -np.inf
        edges = bounds[:-1][full]
        best = np.maximum.reduceat(sums, edges, axis=0)
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        values[full, own] = np.maximum(best, 0)
        if find:
            owner = np.repeat(np.arange(len(full)), np.diff(np.append(edges, n)))
            hit, f = np.nonzero(sums[edges[0] :] == best[owner])
            found = np.full((len(full), FILTERS), -1)
            found[owner[hit][::-1], f[::-1]] = hit[::-1] + edges[0]
            found[best <= 0] = -1
            places[full, own] = found
    return values, places


def first_weights(held: np.ndarray, texts: int, positive: int, seed: int = 3) -> np.ndarray:
    """Weights to start from, given how many other and how many toxic texts hold each word (``held``).

    The first component of each embedding starts at how much more often
    toxic texts hold the word than others do; the rest starts at random.
    """
    rng = np.random.default_rng(seed)
    shares = (held + 0.5) / (np.array([[texts - positive], [positive]]) + 1)
    # Words of few texts tell little: their log ratio is shrunk.
    ratio = np.log(shares[1] / shares[0]) * held.sum(axis=0) / (held.sum(axis=0) + 5)
    weights = blank_weights()
    model = model_of(weights)
    model.embeddings[:] = rng.normal(0, 0.02, model.embeddings.shape)
    model.embeddings[:, 0] = np.clip(ratio, -1, 4) / 2
    for parts in model.filters:
        parts[:] = rng.normal(0, 0.1, parts.shape)
        parts[:, 0, :] += 1 / len(parts)
    model.output[:] = 0.15
    return weights


def fit(
    weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray, weight: np.ndarray, epochs: int, seed: int
) -> None:
    """Fit ``weights`` to labelled texts by Adagrad, in place; ``squares`` sums the squares of all steps so far."""
    rng = np.random.default_rng(seed)
    texts = len(labels)
    model, sums = model_of(weights), model_of(squares)
    moved, bias_moved = [sums.embeddings, *sums.filters, sums.output], sums.bias
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(texts), max(1, texts // 64)):
            part = np.concatenate([rows[bounds[i] : bounds[i + 1]] for i in batch])
            ends = np.concatenate([[0], np.cumsum(bounds[batch + 1] - bounds[batch])])
            used, where = np.unique(part, return_inverse=True)
            local = where.reshape(part.shape)
            vectors = model.embeddings[used]
            values, places = pooled(local, ends, [[vectors @ p for p in parts] for parts in model.filters], True)
            score = 1 / (1 + np.exp(-(values @ model.output + model.bias)))
            error = ((score - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * model.output
            steps = [np.zeros_like(vectors), *[np.zeros_like(p) for p in model.filters], values.T @ error]
            for k, parts in enumerate(model.filters):
                own = places[:, k * FILTERS : (k + 1) * FILTERS]
                text, f = np.nonzero(own >= 0)
                pull = back[text, k * FILTERS + f]
                for shift in range(len(parts)):
                    for kind in range(2):
                        at = local[own[text, f] + shift, kind]
                        np.add.at(steps[0], at, pull[:, None] * parts[shift][:, f].T)
                        np.add.at(steps[1 + k][shift].T, f, pull[:, None] * vectors[at])
            moved[0][used] += steps[0] ** 2
            model.embeddings[used] -= 0.05 * steps[0] / np.sqrt(moved[0][used])
            for values_, step, total in zip((*model.filters, model.output), steps[1:], moved[1:]):
                total += step**2
                values_ -= 0.05 * step / np.sqrt(total)
            bias_moved += float(error.sum()) ** 2
            model.bias -= 0.05 * float(error.sum()) / bias_moved**0.5
    weights[-1, 0], squares[-1, 0] = model.bias, bias_moved


def score_texts(texts: pa.Array, model: Model, tables: list[list[np.ndarray]]) -> np.ndarray:
    """The score of each text, 0 to 1; a text without words gets what the output gives for no hits."""
    data, offsets = flat_texts(texts)
    out = np.full(len(texts), 1 / (1 + np.exp(-model.bias)))
    for low, high in chunks(offsets, 1 << 18):
        part = data[offsets[low] : offsets[high]]
        if len(part):
            rows, bounds = word_buckets(part, offsets[low : high + 1] - offsets[low])
            if len(rows):
                out[low:high] = 1 / (1 + np.exp(-(pooled(rows, bounds, tables)[0].astype(float) @ model.output + model.bias)))
    return out


def language_thresholds(labelled: DataFrame, weights: np.ndarray) -> dict:
    """For each language with 20 toxic rows or more, the threshold with the best F1; the middle one wins a tie."""
    grid = np.linspace(0.3, 0.7, 41)
    shared = labelled.sparkSession.sparkContext.broadcast(weights)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(shared.value)
        tables = model.tables()
        for batch in batches:
            rows, bounds = unpack_words(batch.column("words"))
            cells = []
            for low, high in chunks(bounds, 1 << 16):
                values = pooled(rows[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], tables)[0]
                cells.append(np.searchsorted(grid, 1 / (1 + np.exp(-(values.astype(float) @ model.output + model.bias))), "right"))
            found = pa.array(np.concatenate([*cells, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), found], ["lang", "toxic", "cell"])

    counts = labelled.select("lang", "toxic", "words").filter("lang is not null").mapInArrow(place, "lang string, toxic int, cell long")
    counts = counts.groupBy("lang", "cell").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    known = counts.withColumn("all", F.sum("toxic").over(Window.partitionBy("lang"))).filter("all >= 20")
    tallies: dict = {}
    for row in known.collect():
        tallies.setdefault(row["lang"], np.zeros((2, len(grid) + 1), np.int64))[:, row["cell"]] = row["n"], row["toxic"]
    out = {}
    for lang, tally in tallies.items():
        # Rows from each threshold on: all of them, and the toxic ones.
        taken, hit = tally[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
        f1 = 2 * hit / np.maximum(1, taken + tally[1].sum())
        best = np.flatnonzero(np.isclose(f1, max(f1)))
        out[lang] = float(grid[best[len(best) // 2]])
    return out


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of training: one in five, by its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_words(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """``order, lang, toxic, words`` for every text with a label that is not held out; ``order`` is a hash.

    A repeated row counts once. Only the hashed words move to the labels, a fraction of the text.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            for low, high in chunks(offsets):
                part = data[offsets[low] : offsets[high]]
                blank = np.zeros((0, 2), np.int32), np.zeros(high - low + 1, np.int64)
                words = pack_words(*(word_buckets(part, offsets[low : high + 1] - offsets[low]) if len(part) else blank))
                own = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([own.column("id"), own.column("order"), own.column("lang"), words], ["id", "order", "lang", "words"])

    seen = texts.filter(F.col("text").isNotNull() & ~held_out(F.col("id"))).withColumn("order", F.xxhash64("id", "text"))
    words = seen.mapInArrow(hashed, "id long, order long, lang string, words binary")
    # Labels grow with the texts, so they are not broadcast.
    known = words.join(marks.distinct().hint("merge"), F.col("id") == F.col("_id"))
    once = known.dropDuplicates(["id", "order", "toxic"])
    return materialize(once.select("order", "lang", "toxic", "words"), "labelled")


def texts_with_word(labelled: DataFrame) -> np.ndarray:
    """For each embedding, how many texts with label 0 and with label 1 hold a word of it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            rows, bounds = unpack_words(batch.column("words"))
            toxic = batch.column("toxic").to_numpy()
            for low, high in chunks(bounds, 1 << 18):
                owner = np.repeat(np.arange(low, high), np.diff(bounds[low : high + 1]))
                pairs = np.unique(owner[:, None] * (2 * BUCKETS) + rows[bounds[low] : bounds[high]])
                np.add.at(held, (toxic[pairs // (2 * BUCKETS)], pairs % (2 * BUCKETS)), 1)
        used = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[0, used]), pa.array(held[1, used])], ["row", "other", "toxic"])

    counts = labelled.select("toxic", "words").mapInArrow(count, "row long, other long, toxic long")
    found = counts.groupBy("row").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow()
    held = np.zeros((2, 2 * BUCKETS))
    held[:, found["row"].to_numpy()] = found["other"].to_numpy(), found["toxic"].to_numpy()
    return held


def train(labelled: DataFrame) -> np.ndarray:
    """The weights of a model fitted to all rows of :func:`labelled_words`.

    Without toxic texts, or without others, there is nothing to tell apart and the model is blank.
    """
    texts, positive, size = labelled.agg(F.count(F.lit(1)), F.sum("toxic"), F.sum(F.octet_length("words"))).first()
    if not texts or not 0 < positive < texts:
        return blank_weights()
    weights = first_weights(texts_with_word(labelled), texts, positive)
    squares = np.full_like(weights, 1e-3)
    epochs = min(6, -(-ROUND_TEXTS // texts))
    balance = np.array([texts / (2 * (texts - positive)), texts / (2 * positive)])
    names = [f"{kind}{i}" for kind in "ws" for i in range(FILTERS)]
    parts = labelled.select("order", "toxic", "words", F.pmod("order", F.lit(-(-size // (4 * PART_WORDS)) or 1)).alias("part"))
    for turn in range(ROUNDS):
        shared = labelled.sparkSession.sparkContext.broadcast((weights, squares))

        def fit_part(table: pa.Table) -> pa.Table:
            table = table.sort_by("order")
            start, sums = shared.value
            own, steps = start.copy(), sums.copy()
            labels = table["toxic"].to_numpy().astype(np.int64)
            fit(own, steps, *unpack_words(table["words"].combine_chunks()), labels, balance[labels], epochs, turn)
            used = np.flatnonzero((steps != sums).any(axis=1))
            return pa.table([pa.array(used), *map(pa.array, np.concatenate([own[used], steps[used]], axis=1).T)], ["row", *names])

        fitted = parts.groupBy("part").applyInArrow(fit_part, "row long, " + ", ".join(f"{name} float" for name in names))
        # Of each weight, the parts that changed it have a say.
        mean = fitted.groupBy("row").agg(*[F.avg(name).alias(name) for name in names]).toArrow()
        both = np.stack([mean[name].to_numpy() for name in names], axis=1)
        weights[mean["row"].to_numpy()], squares[mean["row"].to_numpy()] = both[:, :FILTERS], both[:, FILTERS:]
    return weights


def learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[Model, dict]:
    """A model and its thresholds by language from all labelled documents that are not held out."""
    marks = labels.filter("toxic in (0, 1)").select(F.col(id_col).cast("long").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled_words(texts, marks)
    weights = train(labelled)
    thresholds = language_thresholds(labelled, weights) if weights[: 2 * BUCKETS].any() else {}
    discard(labelled)
    return model_of(weights), thresholds


def drop_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`score_documents` does not reject.

    Each row is judged where it is, so rows without an id and repeated rows are, too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, id_col, text_col, lang_col))
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, thresholds = shared.value
        tables = model.tables()
        for batch in batches:
            limits = np.array([thresholds.get(x, 0.5) for x in batch.column(lang).to_pylist()], np.float64)
            yield batch.filter(pa.array(score_texts(batch.column(text), model, tables) < limits))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col, held_out, score, predicted, threshold, rejected`` for each row of ``docs``.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; other values and nulls
    are left out). The model learns from labelled documents that are not held
    out. ``predicted`` is 1 from a score of 0.5 on; ``rejected`` holds the
    score against the threshold of the document's language, 0.5 where none
    was set. A null text counts as empty and gets the score of one. Repeated
    rows give repeated results. Other columns are ignored. Where the labels
    are all of one kind or missing, every document scores 0.12 and none is rejected.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, id_col, text_col, lang_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, thresholds = shared.value
        tables = model.tables()
        for batch in batches:
            limits = [thresholds.get(lang, 0.5) for lang in batch.column(2).to_pylist()]
            scores = score_texts(batch.column(1), model, tables)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(limits, pa.float64())], ["id", "score", "threshold"])

    scored = texts.mapInArrow(score, "id bigint, score double, threshold double")
    return scored.select(
        F.col("id").alias(id_col),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        (F.col("score") >= F.col("threshold")).alias("rejected"),
    )
