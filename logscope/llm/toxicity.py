"""A convolutional text classifier for toxic documents, trained on every labelled document.

Words are hashed to embeddings. Filters that see one, two or three words slide
over the whole text, each keeps its strongest response (max pooling), and a
logistic layer turns the responses into a score. Words rare in the training
documents share one embedding, so that no document can be learned by heart.

Training goes in rounds. In each, every task learns from its own part of the
documents, starting from the same weights, and the mean of what the tasks learned
starts the next round. Only sums and weights of fixed size reach the driver.

The score depends on the text alone. Thresholds for it are calibrated by
language, since a fixed one errs differently in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.hashing import plain, slices, texts, word_hashes
from logscope.operators.joins import broadcast_if_small
from logscope.workspace import Scratch

BUCKETS, DEPTH, FILTERS, WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
SAMPLE = 8000  # training documents that one task learns from in a round
ROUNDS = 4
LEAST_DOCS = 4  # training documents that must hold a word for it to have its own embedding
_CHUNK = 1 << 16  # weights in one row when those of several tasks are averaged
_PAD = max(WIDTHS) - 1


def _word_buckets(text: np.ndarray) -> np.ndarray:
    return (word_hashes(plain(text)) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


@dataclass
class ToxicityModel:
    """Weights of the network and the thresholds of each language; ``""`` holds the one for all others."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # (width, depth, filters) each
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.7})

    def responses(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of every filter per document, where it was, and all words with padding between documents."""
        gap = np.zeros(_PAD, np.int64)
        words = np.concatenate([x for d in docs for x in (d if len(d) else gap[:1], gap)])
        size = np.array([max(1, len(d)) for d in docs])
        start = np.concatenate([[0], np.cumsum(size + _PAD)])
        seen = self.embeddings[words]
        best, place = [], []
        for bank in self.filters:
            out = seen @ bank[0]
            for j in range(1, len(bank)):
                out[:-j] += seen[j:] @ bank[j]
            at = np.stack([out[s : s + n].argmax(axis=0) + s for s, n in zip(start[:-1], size, strict=True)])
            best.append(np.take_along_axis(out, at, axis=0))
            place.append(at)
        return np.maximum(np.hstack(best), 0), np.stack(place), words

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        """Scores between 0 and 1 for documents given as word buckets."""
        best, _, _ = self.responses(docs)
        return 1 / (1 + np.exp(-np.clip(best @ self.weights + self.bias, -30, 30)))


State = dict[str, np.ndarray]  # weights by name, and for each the sum of its squared steps as ``"name²"``


def _begin(held: np.ndarray, docs: np.ndarray, seed: int) -> State:
    """Weights before training: ``held`` says how many clean and toxic documents hold each word, ``docs`` how many there are."""
    random = np.random.default_rng(seed)
    share = (held + 0.5) / (docs[:, None] + 1)
    known = held.sum(axis=0) >= LEAST_DOCS
    known[0] = False
    embeddings = random.normal(0, 0.1, (BUCKETS, DEPTH))
    embeddings[:, 0] = np.log(share[1] / share[0]) / 2  # words told apart by their counts give training a start
    embeddings[~known] = 0
    state = {"embeddings": embeddings, "weights": np.full(FILTERS * len(WIDTHS), 0.2), "bias": np.array([-1.0])}
    for i, w in enumerate(WIDTHS):
        state[f"filter{i}"] = random.normal(0, 0.2, (w, DEPTH, FILTERS))
        state[f"filter{i}"][0, 0] = np.abs(state[f"filter{i}"][0, 0]) + 0.5
    squares = {f"{k}²": np.full(v.shape, 1e-8) for k, v in state.items() if k != "embeddings"}
    return state | squares | {"embeddings²": np.where(known, 1e-8, np.inf)}  # unknown words never move


def _model(state: State) -> ToxicityModel:
    return ToxicityModel(state["embeddings"], [state[f"filter{i}"] for i in range(len(WIDTHS))], state["weights"], float(state["bias"][0]))


def _learn(state: State, docs: list[np.ndarray], toxic: np.ndarray, share: float, epochs: range, seed: int) -> State:
    """The weights after some epochs over ``docs``; ``share`` is that of toxic documents in all of them."""
    random = np.random.default_rng([seed, epochs.start])
    state = {k: v.astype(np.float64) for k, v in state.items()}
    model = _model(state)
    balance = np.where(toxic == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    for epoch in epochs:
        order = random.permutation(len(docs))
        rate = 0.05 / (1 + epoch)
        for part in np.array_split(order, max(1, len(docs) // 32)):
            best, place, words = model.responses([docs[i] for i in part])
            p = 1 / (1 + np.exp(-np.clip(best @ model.weights + model.bias, -30, 30)))
            error = (p - toxic[part]) * balance[part] / len(part)
            back = error[:, None] * model.weights * (best > 0)
            step = best.T @ error + 1e-3 * model.weights
            state["weights²"] += step**2
            state["bias²"] += error.sum() ** 2
            model.weights -= rate * step / np.sqrt(state["weights²"])
            model.bias -= rate * error.sum() / np.sqrt(state["bias²"][0])
            touched, moves = [], []
            for b, bank in enumerate(model.filters):
                g, squares = back[:, b * FILTERS : (b + 1) * FILTERS], state[f"filter{b}²"]
                for j in range(len(bank)):
                    word = words[place[b] + j]
                    step = np.einsum("df,dfe->ef", g, model.embeddings[word]) + 1e-4 * bank[j]
                    touched.append(word.ravel())
                    moves.append((g[:, :, None] * bank[j].T[None]).reshape(-1, DEPTH))
                    squares[j] += step**2
                    bank[j] -= rate * step / np.sqrt(squares[j])
            ids, at = np.unique(np.concatenate(touched), return_inverse=True)
            moved = np.zeros((len(ids), DEPTH))
            np.add.at(moved, at, np.concatenate(moves))
            state["embeddings²"][ids] += (moved**2).mean(axis=1)
            model.embeddings[ids] -= rate * moved / np.sqrt(state["embeddings²"][ids])[:, None]
    return state | {"bias": np.array([model.bias])}


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = pa.array([_word_buckets(t).astype(np.int32) for t in texts(batch, "text")], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("turn"), words], ["label", "turn", "words"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each label hold each word; word 0, which stands for none, counts the documents."""
    held = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for label, words in zip(batch.column("label").to_pylist(), _word_lists(batch), strict=True):
            held[label, np.unique(words)] += 1
            held[label, 0] += 1
    word = np.flatnonzero(held.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(held[0, word]), pa.array(held[1, word])], ["word", "clean", "toxic"])


def _word_lists(batch: pa.RecordBatch) -> list[np.ndarray]:
    lists = batch.column("words")
    at = lists.offsets.to_numpy()
    values = lists.values.to_numpy()
    return [values[i:j] for i, j in zip(at[:-1], at[1:], strict=True)]


def _mean(chunks: pa.Table) -> pa.Table:
    """The mean of one chunk of weights over all tasks, by the documents that each learned from."""
    docs = chunks.column("docs").to_numpy()
    total = sum(np.frombuffer(v.as_py(), np.float32) * (n / docs.sum()) for v, n in zip(chunks.column("values"), docs, strict=True))
    return pa.table({"at": chunks.column("at")[:1], "values": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _train_round(rows: DataFrame, state: State, share: float, epochs: range, seed: int) -> State:
    """One round: each task learns from its documents, ``SAMPLE`` at a time, and the results are averaged."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen, docs, toxic = state, 0, [], []
        for batch in batches:
            docs += [w.copy() for w in _word_lists(batch)]
            toxic += batch.column("label").to_pylist()
            if len(docs) >= SAMPLE:
                now, seen, docs, toxic = _learn(now, docs, np.array(toxic), share, epochs, seed), seen + len(docs), [], []
        if docs:
            now, seen = _learn(now, docs, np.array(toxic), share, epochs, seed), seen + len(docs)
        flat = np.concatenate([v.ravel() for v in now.values()]).astype(np.float32)
        for at in range(0, len(flat) if seen else 0, _CHUNK):
            yield pa.RecordBatch.from_pylist([{"at": at, "docs": float(seen), "values": flat[at : at + _CHUNK].tobytes()}])

    learned = rows.mapInArrow(learn, "at long, docs double, values binary").groupBy("at").applyInArrow(_mean, "at long, values binary")
    flat = np.concatenate([np.frombuffer(r["values"], np.float32) for r in sorted(learned.collect(), key=lambda r: r["at"])])
    ends = np.cumsum([v.size for v in state.values()])
    return {k: part.reshape(state[k].shape) for k, part in zip(state, np.split(flat, ends[:-1]), strict=True)}


def _thresholds(score: np.ndarray, toxic: np.ndarray, lang: np.ndarray, default: float, weight: np.ndarray) -> dict[str, float]:
    """For each language with 20 toxic documents or more, the cut that tells most documents right; of equal ones the nearest to ``default``.

    ``weight`` says how many documents each entry stands for.
    """
    found = {"": default}
    cuts = np.array(sorted(np.arange(1, 20) / 20, key=lambda c: (round(abs(c - default), 6), -c)))
    for name in set(lang.tolist()) - {None}:
        mine = lang == name
        if (toxic * weight)[mine].sum() >= 20:
            right = [round(float((((score[mine] >= c) == toxic[mine]) * weight[mine]).sum()), 6) for c in cuts]
            found[name] = float(cuts[int(np.argmax(right))])
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """All ``docs`` that have a label, with it; each ``stands_for`` one document. An id with both labels is toxic."""
    one = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias(label_col))
    few, _ = broadcast_if_small(one)  # ids and labels alone, so that texts stay where they are
    return docs.join(few, id_col).withColumn("stands_for", F.lit(1.0))


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang", epochs: int = 12, seed: int = 3) -> ToxicityModel:
    """Fit the classifier on all rows labelled 0 or 1.

    The texts whose hash 5 divides are kept back from training, and all of them
    calibrate the thresholds; a column ``stands_for`` counts a row more than once
    there. Other rows are ignored. With one label only, or none, every score is that label's share.
    """
    scratch = Scratch(labelled.sparkSession, "toxicity")
    weight = F.col("stands_for") if "stands_for" in labelled.columns else F.lit(1.0)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.col(lang_col).alias("lang"), weight.alias("stands_for"), F.xxhash64(text_col).alias("turn"))
    rows = rows.where("label in (0, 1)")
    kept = F.pmod("turn", F.lit(5)) == 0
    hashed = scratch.save("hashed", rows.where(~kept).select("text", "label", "turn").mapInArrow(_hashed, "label int, turn long, words array<int>"))
    # a text's place goes by its hash, so that no task gets documents of one kind
    tasks = max(1, round(hashed.count() / SAMPLE))
    words = scratch.save("words", hashed.repartition(tasks, "turn").sortWithinPartitions("turn", "label").select("label", "words"))
    counts = words.mapInArrow(_count_words, "word long, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    held = np.zeros((2, BUCKETS))
    held[:, counts.column("word").to_numpy()] = [counts.column("clean").to_numpy(), counts.column("toxic").to_numpy()]
    docs = held[:, 0].copy()
    if not docs.all():
        always = 30.0 if docs[1] else -30.0
        return ToxicityModel(np.zeros((BUCKETS, DEPTH), np.float32), [np.zeros((w, DEPTH, FILTERS), np.float32) for w in WIDTHS], np.zeros(FILTERS * len(WIDTHS)), always)
    state = _begin(held, docs, seed)
    for part in np.array_split(np.arange(epochs), min(ROUNDS, epochs)):
        state = _train_round(words, state, docs[1] / docs.sum(), range(int(part[0]), int(part[-1]) + 1), seed)
    scratch.drop()
    model = _model(state)
    scored = score_toxicity(rows.where(kept).withColumnRenamed("label", "is_toxic"), model)
    steps = scored.groupBy("lang", "is_toxic", (F.floor(F.col("score") * 20) / 20).alias("score")).agg(F.sum("stands_for").alias("n")).orderBy("lang", "is_toxic", "score").collect()
    if steps:
        score, toxic, lang, n = (np.array([r[c] for r in steps], kind) for c, kind in (("score", float), ("is_toxic", np.int64), ("lang", object), ("n", float)))
        model.thresholds = _thresholds(score, toxic, lang, 0.7, n)
    return model


def _apply(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        score = np.zeros(batch.num_rows)
        held: list[np.ndarray] = []
        for i, text in enumerate(texts(batch, "text")):
            held.append(_word_buckets(text))
            if sum(map(len, held)) > 50_000 or i == batch.num_rows - 1:
                score[i + 1 - len(held) : i + 1] = model.score(held)
                held = []
        yield pa.RecordBatch.from_arrays([batch.column("rest"), batch.column("text"), pa.array(score)], ["rest", "text", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """All input columns, then ``score double`` and ``toxic boolean`` (the score reaches the language's threshold).

    Input columns of these two names are replaced. Null and empty texts score as
    a text without known words. A null or unknown language takes the common threshold.
    """
    others = [c for c in docs.columns if c not in (text_col, "score", "toxic")]
    rest = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    rows = docs.select(rest.alias("rest"), F.col(text_col).alias("text"))
    kind = rows.schema["rest"].dataType.simpleString()
    out = rows.mapInArrow(lambda b: _apply(b, model), f"rest {kind}, text string, score double")
    columns = {c: F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)} | {text_col: F.col("text").alias(text_col)}
    cut = F.lit(model.thresholds[""])
    for name, value in model.thresholds.items():
        if name and lang_col:
            cut = F.when(columns[lang_col] == name, value).otherwise(cut)
    return out.select(*[columns[c] for c in docs.columns if c in columns], "score", (F.col("score") >= cut).alias("toxic"))
