"""Language identification: sparse multinomial logistic regression on character n-grams.

A text's features are its n-grams of one to four characters, counted in hashed
slots and weighted by TF-IDF. How many texts use a slot is counted over all
training texts. The weights are learned with follow-the-regularised-leader and
an elastic-net penalty, which leaves most of them zero, from a sample of at most
``sample`` texts on average, taken evenly from all languages. A last part of the
sample sets the temperature that makes scores match how often they are right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.storage import stored
from signal_lake.llm.workers import send_code

SLOTS, LONGEST = 1 << 16, 4
UNKNOWN = "und"
MOST_LANGUAGES = 500
LETTER = re.compile(r"[^\W\d_]")
BLOCK_CHARS = 1 << 20


def count_slots(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all n-grams of a text, and how often each occurs; words are taken in lower case."""
    text = " " + text.lower() + " "
    totals = np.zeros(SLOTS, np.int64) if len(text) > BLOCK_CHARS else None
    for start in range(0, len(text), BLOCK_CHARS):
        # Blocks share the characters that n-grams across their border need.
        codes = np.frombuffer(text[max(start - LONGEST + 1, 0) : start + BLOCK_CHARS].encode("utf-32-le", "replace"), "<u4")
        old = min(start, LONGEST - 1)
        grams, found = np.zeros(len(codes), np.uint32), []
        for n in range(1, min(LONGEST, len(codes)) + 1):
            # The hash of an n-gram comes from that of the n-gram without its last character.
            grams = (grams[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * np.uint32(2654435761)
            grams ^= grams >> np.uint32(15)
            found.append(grams[max(old - n + 1, 0) :] & np.uint32(SLOTS - 1))
        # A stable sort of 16-bit numbers takes linear time.
        ordered = np.sort(np.concatenate(found).astype(np.uint16), kind="stable")
        ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
        slots, counts = ordered[ends], np.diff(ends, prepend=-1)
        if totals is None:
            return slots, counts
        totals[slots] += counts
    slots = np.flatnonzero(totals)
    return slots, totals[slots]


def weigh(slots: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF of each slot, with unit length."""
    values = (1 + np.log(counts)) * rarity[slots]
    return values / (np.linalg.norm(values) or 1)


@dataclass
class Model:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values.astype(np.float32) @ self.weights[slots] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        slots, counts = count_slots(text)
        chances = softmax(self.scores(slots, weigh(slots, counts, self.rarity)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(
    examples: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], rarity: np.ndarray,
    rate: float = 0.5, lasso: float = 0.1, ridge: float = 1e-3, passes: int = 3, seed: int = 5,
) -> Model:
    """Fit weights by follow-the-regularised-leader on four fifths of the examples, then the temperature on the rest.

    Each weight has its own step size, which falls with the squares of its past
    gradients. ``lasso`` keeps weights at zero until their gradients add up to
    more than that; ``ridge`` shrinks the others.
    """
    pull = np.zeros((SLOTS + 1, len(languages)))
    squares = np.zeros_like(pull)
    random = np.random.default_rng(seed)
    order = random.permutation(len(examples))
    learned, kept = order[len(order) // 5 :], order[: len(order) // 5]

    def current(rows: np.ndarray) -> np.ndarray:
        z = pull[rows]
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / (ridge + (1 + np.sqrt(squares[rows])) / rate)

    for _ in range(passes):
        for i in random.permutation(learned):
            slots, values, language = examples[i]
            rows, inputs = np.append(slots, SLOTS), np.append(values, 1.0)
            weights = current(rows)
            error = softmax(inputs @ weights)
            error[language] -= 1
            gradient = inputs[:, None] * error
            steps = (np.sqrt(squares[rows] + gradient**2) - np.sqrt(squares[rows])) / rate
            pull[rows] += gradient - steps * weights
            squares[rows] += gradient**2
    weights = current(np.arange(SLOTS + 1))
    model = Model(languages, rarity, weights[:-1].astype(np.float32), weights[-1])
    if len(kept):
        scores = np.array([model.scores(s, v) for s, v, _ in (examples[i] for i in kept)])
        truth = np.array([examples[i][2] for i in kept])
        heat = np.geomspace(0.05, 5, 60)
        loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in heat]
        model.temperature = float(heat[int(np.argmin(loss))])
    return model


def slot_frequencies(df: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and the number of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for value in batch[0]:
                found[count_slots(value.as_py())[0]] += 1
                found[SLOTS] += 1
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for value in batch[0]:
                total += np.frombuffer(value.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    # Each task gives one array of fixed size; these are added up by a few tasks, then by one, an array at a time.
    partial = df.select(text).mapInArrow(counted, "counts binary")
    total = partial.repartition(64).mapInArrow(added, "counts binary").repartition(1).mapInArrow(added, "counts binary").head()
    counts = np.frombuffer(total[0], np.int64)
    return counts[:SLOTS], int(counts[SLOTS])


def fit(df: DataFrame, text: str = "text", language: str = "lang", sample: int = 6000, seed: int = 5) -> Model:
    """Learn the languages of labelled texts.

    Rows without text, letter or language are left out. About ``sample`` texts
    in all, an equal share for each language, are learned from; they travel as
    counts of at most ``SLOTS`` features. An empty table gives a model that
    knows no language and can't be used.
    """
    send_code(df)
    labelled = df.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and text rlike '\\\\p{L}' and language is not null")
    sizes = labelled.groupBy("language").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    languages = sorted(row["language"] for row in sizes)
    if not languages:
        raise ValueError("no text has a language to learn")
    frequencies, texts = slot_frequencies(labelled, "text")
    rarity = np.log((1 + texts) / (1 + frequencies)) + 1
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["language"], sample / len(sizes) / row["count"])])
    chance = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.where(chance < share[F.col("language")])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_slots(value.as_py()) for value in batch["text"]]
            packed = [pa.array([x[i].astype("<i4").tobytes() for x in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["language"], *packed], ["language", "slots", "counts"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for language, slots, counts in (row.values() for batch in batches for row in batch.to_pylist()):
            slots = np.frombuffer(slots, "<i4")
            examples.append((slots, weigh(slots, np.frombuffer(counts, "<i4"), rarity), languages.index(language)))
        model = train(examples, languages, rarity)
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "bias": model.bias.tobytes(), "temperature": model.temperature}])

    rows = stored(drawn.select("language", "text").mapInArrow(features, "language string, slots binary, counts binary"), "language-sample")
    # The sample is bounded, so one task can learn from it.
    one = rows.repartition(1).sortWithinPartitions("language", "slots", "counts")
    row = one.mapInArrow(trained, "weights binary, bias binary, temperature double").head()
    weights = np.frombuffer(row["weights"], np.float32).reshape(SLOTS, len(languages))
    return Model(languages, rarity, weights, np.frombuffer(row["bias"], np.float64), row["temperature"])


def identify(df: DataFrame, model: Model, text: str = "text", language: str = "language", score: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and how sure the model is, from 0 to 1.

    A NULL text, or one without a letter, is ``und`` with score 0. Columns that
    have the names of the added ones are replaced.
    """
    send_code(df)

    @F.arrow_udf("struct<language:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.predict(value.as_py()) for value in batch]
            names, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return df.withColumn("__found", predicted(F.col(text))).withColumns({language: F.col("__found.language"), score: F.col("__found.score")}).drop("__found")
