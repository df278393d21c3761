"""Score texts for toxicity from many weak voters.

1. *Voters.*  Words, and patterns "begins with these letters and goes on",
   that are far more frequent in texts labelled toxic than in others.  Each one
   votes on the texts that contain it.
2. *Label model.*  Annotators err too, so the label is one more voter.  A
   generative model, fitted by expectation maximisation, estimates how often
   each voter fires on toxic and on clean texts, and how strongly voters
   repeat each other; correlated ones share their weight.  It gives each
   training text a probability of being toxic.
3. *Classifier.*  A logistic regression learns these probabilities from the
   voters' patterns alone and scores the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, functions as F

from lanestat.llm.blocks import cut_lineage, give_back_memory

MAX_PER_CLASS = 4_000
MAX_VOTERS = 1_000
PREFIXES = range(3, 11)
THRESHOLD = 0.7
_TEXTS_AT_ONCE = 2_000_000


def patterns(word: str) -> list[str]:
    """The word itself, and its beginnings that are shorter than the word."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if n < len(word))]


def words_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The text and the code of every word, and the distinct words."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\p{L}\p{M}]+", " ")
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain))
    flat = words.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    return owner, flat.indices.to_numpy(), flat.dictionary.to_pylist()


class Finder:
    """Which voters fire on which texts."""

    def __init__(self, voters: list[str]):
        self.number = {pattern: i for i, pattern in enumerate(voters)}

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and voter, each pair once."""
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner, code, words = words_by_text(texts)
        hits = [[i for p in patterns(w) if (i := self.number.get(p)) is not None] for w in words]
        size = np.fromiter(map(len, hits), np.int64, len(hits))
        flat = np.fromiter((i for h in hits for i in h), np.int64, int(size.sum()))
        some = size[code] > 0
        owner, code = owner[some], code[some]
        ends = np.cumsum(size[code])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.cumsum(size)[code] - ends, size[code])
        found = np.unique(np.repeat(owner, size[code]) * len(self.number) + flat[at])
        return found // max(1, len(self.number)), found % max(1, len(self.number))


@dataclass
class Model:
    voters: list[str]
    weights: np.ndarray
    intercept: float


def _parts(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """Batches of about two megabytes of text; a longer text comes alone."""
    for batch in batches:
        if batch.num_rows:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()) // _TEXTS_AT_ONCE
            edges = np.flatnonzero(np.diff(size, prepend=-1, append=-2))
            for a, b in zip(edges[:-1], edges[1:]):
                yield batch.slice(a, b - a)


def find_voters(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Patterns with the strongest tie to the toxic label, by a z score."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for part in _parts(batches):
            owner, code, words = words_by_text(part.column(1))
            label = part.column(2).to_numpy(zero_copy_only=False)
            for k, text in enumerate(np.split(code, np.searchsorted(owner, np.arange(1, part.num_rows)))):
                seen[int(label[k])].update({p for c in np.unique(text) for p in patterns(words[c])})
        names = list(seen[0].keys() | seen[1].keys())
        for at in range(0, len(names), 50_000):
            some = names[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({"pattern": some, "clean": [seen[0][p] for p in some],
                                              "toxic": [seen[1][p] for p in some]})
        seen, names = (), []
        give_back_memory()

    rate = lambda column, n: (F.sum(column) + 0.5) / (n + 1)
    z = (F.log(rate("toxic", toxic)) - F.log(rate("clean", clean))) / F.sqrt(
        1 / (F.sum("toxic") + 0.5) + 1 / (F.sum("clean") + 0.5))
    counted = sample.select("doc_id", "text", "toxic").mapInArrow(count, "pattern string, clean long, toxic long")
    best = counted.groupBy("pattern").agg(z.alias("z"), F.sum("toxic").alias("n")).where("n >= 4 and z >= 3")
    return [r.pattern for r in best.orderBy(F.desc("z"), "pattern").limit(MAX_VOTERS).collect()]


def label_model(votes: np.ndarray, label: np.ndarray, steps: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from all votes and the label."""
    seen = np.column_stack([votes.astype(bool), label.astype(bool)])
    prior = np.clip(label.mean(), 1e-4, 1 - 1e-4)
    belief = np.clip(label.astype(float), 0.1, 0.9)
    for _ in range(steps):
        weight = np.array([1 - belief, belief])
        rate = (weight @ seen + 0.5) / (weight.sum(1, keepdims=True) + 1)
        rate[:, -1] = np.clip(rate[:, -1], 0.02, 0.98)
        # What is left of the votes once the class is known shows who repeats whom.
        # Some texts at a time: the votes fill one table of floats, not several.
        rest, squares = np.empty(seen.shape), np.zeros(seen.shape[1])
        for at in range(0, len(seen), 500):
            some, sure = rest[at:at + 500], belief[at:at + 500, None]
            some[:] = seen[at:at + 500] - sure * rate[1] - (1 - sure) * rate[0]
            squares = np.vstack([squares, some ** 2]).sum(0)
        scale = np.sqrt(squares) + 1e-9
        repeats = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1)
        del rest, some
        share = 1 / np.maximum(1, repeats.sum(0))
        share[-1] = 1
        # A silent voter abstains; only the annotator's "no" counts as a vote.
        votes_for = np.log(rate[1] / rate[0])
        log_odds = seen @ (votes_for * share)
        log_odds += (1 - seen[:, -1]) * np.log((1 - rate[1, -1]) / (1 - rate[0, -1]))
        belief = 1 / (1 + np.exp(-np.clip(log_odds + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def fit(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> Model:
    """Train on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id,
    toxic``) speaks of.

    At most ``max_per_class`` rows of each label are used, chosen by a hash of
    the id before any text is read; the classifier weighs them back to the labels'
    true share.  With one label only, the model scores every text alike.  Null ids
    and labels other than 0 and 1 don't count.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")), "doc_id")
    total = {r.toxic: r.n for r in ids.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [ids.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for k in (0, 1)]
    few = F.broadcast(chosen[0].union(chosen[1]).distinct())
    sample = cut_lineage(docs.select("doc_id", F.col("text").cast("string")).join(few, "doc_id"))
    used = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(used) < 2:
        return Model([], np.zeros(0), 8.0 if 1 in used else -8.0)
    voters = find_voters(sample, used[1], used[0])
    if not voters:
        return Model([], np.zeros(0), float(np.log(total[1] / total[0])))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(voters)
        for part in _parts(batches):
            text, voter = finder.pairs(part.column(1))
            edges = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0), "toxic": part.column(2),
                "votes": pa.array([voter[a:b] for a, b in zip(edges[:-1], edges[1:])], pa.list_(pa.int64()))})

    rows = sample.mapInArrow(vote, "doc_id long, toxic int, votes array<long>").collect()
    rows.sort(key=lambda r: r.doc_id)
    votes = np.zeros((len(rows), len(voters)), bool)
    for row, found in zip(votes, rows):
        row[found.votes] = True
    label = np.array([r.toxic for r in rows])
    belief = label_model(votes, label)
    weight = np.array([total[k] / used[k] for k in (0, 1)])[label]
    training = [(y, float(w * p), SparseVector(len(voters), found.votes, np.ones(len(found.votes))))
                for found, b, w in zip(rows, belief, weight) for y, p in ((1.0, b), (0.0, 1 - b)) if p > 1e-3]
    frame = spark.createDataFrame(training, ["label", "weight", "features"]).coalesce(2)
    learned = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=40).fit(frame)
    return Model(voters, learned.coefficients.toArray(), float(learned.intercept))


def with_score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; an equally named column is replaced.

    The whole text counts.  A null or empty text, or one without any known
    pattern, gets the score of a text on which no voter fires.
    """
    # Only the text goes to the worker, and only the score comes back.
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(model.voters)
        for batch in texts:
            sums = [np.zeros(0)]
            for part in _parts([pa.RecordBatch.from_arrays([batch], ["text"])], 0):
                text, voter = finder.pairs(part.column(0))
                sums.append(np.bincount(text, model.weights[voter], minlength=part.num_rows) + model.intercept)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums), -30, 30))))
        give_back_memory()

    return docs.drop(score_col).withColumn(score_col, score(F.col(text_col).cast("string")))


def held_out(doc_id: str) -> Column:
    """A third of all documents, by a checksum of the id, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the labelled documents that are not held out."""
    return fit(docs, labels.where(~held_out("doc_id")))
