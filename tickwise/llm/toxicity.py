"""Toxicity of documents: abusive terms, also misspelled ones, judged in their context.

Words are looked up with one edit of tolerance in a lexicon: common insults, and terms
that labelled documents use almost only when they are toxic.  A near miss of an insult
that clean documents use too is a word of its own and no hit.  The words around each hit
tell whether it is quoted or reported rather than aimed at someone.  A logistic model,
fitted on labelled documents, weighs these findings into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.lexicon_match import FuzzyLexicon
from tickwise.llm.storage import materialize, table

#: Common insults and words of contempt: English, German, French, Spanish.
INSULTS = """
airhead arse arsehole ass asshole bastard bitch bonehead bozo brainless bullshit buffoon clown coward creep cretin
cunt degenerate despicable dickhead dimwit dipshit disgusting douche douchebag dumb dumbass dunce filth filthy fool
freak fucker fucking garbage halfwit hideous idiot idiotic idiots ignorant imbecile jackass jerk kys lame laughable
liar loser losers lowlife lunatic maggot mindless moron moronic morons motherfucker nitwit numbskull oaf parasite
pathetic pig pigs prick psycho pussy rat repulsive revolting retard retarded rubbish scoundrel scum scumbag shit
shithead shitty sicko simpleton slut sucker stupid stupidity swine thug trash twat twit ugly vermin vile wanker
weakling weirdo wimp worthless wretch
abschaum arschloch blödmann depp dummkopf dreckskerl hurensohn missgeburt scheiße schwachkopf trottel vollidiot wichser
abruti connard connasse crétin débile enculé imbécile merde ordure pourriture salaud salope
cabrón capullo escoria estúpido gilipollas idiota imbécil mierda pendejo puta zorra
""".split()
#: Words that report or discuss what someone else said.
REPORTING = frozenset("""
called calling calls quote quoted quotes quoting said say saying says term meaning means word words wrote writes
nannte sagte wort zitat dit appelé citation mot dijo llamó palabra cita
""".split())
QUOTES = frozenset("\"'“”„«»‘’`")
WINDOW = 6
FINDINGS = ("aimed", "quoted", "density")
SAMPLE_ROWS = 10_000
# A learned term stands in so many different places of toxic documents, and so much more often there than elsewhere.
LEAST_PLACES = 5
LEAST_TOXIC_SHARE = 0.9
KNOWN_WORDS = 500_000  # a task forgets which words are harmless beyond so many

_WORD = re.compile(r"[^\W_]+(?:[*@$]+[^\W_]+)*")


class Lexicon(NamedTuple):
    insults: list[str]   # matched with one edit of tolerance
    learned: list[str]   # matched as they are
    ordinary: list[str]  # near misses of insults that clean documents use


class Detector:
    def __init__(self, lexicon: Lexicon):
        self.insults = FuzzyLexicon(lexicon.insults)
        self.learned, self.ordinary = frozenset(lexicon.learned), frozenset(lexicon.ordinary)
        self.harmless: set[str] = set()
        self.hits: set[str] = set()

    def is_hit(self, word: str) -> bool:
        return word in self.learned or (word not in self.ordinary and self.insults.find(word) is not None)

    def findings(self, text: str) -> list[float]:
        """FINDINGS of one text: whether hits are aimed or quoted, and how dense the aimed ones are."""
        text = text.lower()
        words = _WORD.findall(text)
        distinct = set(words)
        for word in distinct - self.harmless - self.hits:
            (self.hits if self.is_hit(word) else self.harmless).add(word)
        if len(self.harmless) > KNOWN_WORDS:
            self.harmless.clear()
        if distinct.isdisjoint(self.hits):
            return [0.0] * len(FINDINGS)
        counts = [0, 0]
        for i, match in enumerate(_WORD.finditer(text)):
            if match[0] in self.hits:
                counts[self._quoted(text, match, words, i)] += 1
        return [*(float(c > 0) for c in counts), 100 * counts[0] / (len(words) + 20)]

    @staticmethod
    def _quoted(text: str, match: re.Match, words: list[str], i: int) -> bool:
        """Whether the hit stands in quotation marks or next to a word of reporting."""
        marked = text[match.start() - 1:match.start()] in QUOTES and text[match.end():match.end() + 1] in QUOTES
        return (marked and match.start() > 0 and match.end() < len(text)) or not REPORTING.isdisjoint(
            words[max(0, i - WINDOW):i + WINDOW + 1])


def find_abuse(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The columns of ``docs`` but for ``text``, with ``findings array<double>``."""
    kept = [f for f in docs.schema.fields if f.name not in ("text", "findings")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = Detector(lexicon)
        for batch in batches:
            found = [detector.findings(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array(found, pa.list_(pa.float64()))],
                names=[*[f.name for f in kept], "findings"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "findings array<double>"])
    return docs.mapInArrow(run, schema)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights with the intercept first, never negative for a finding."""
    x = np.hstack([np.ones((len(x), 1)), x])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    free = np.ones(x.shape[1], dtype=bool)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights[free] += np.linalg.solve(bend[np.ix_(free, free)], slope[free])
        free[1:] &= weights[1:] >= 0
        weights[1:] = np.maximum(weights[1:], 0)
    return weights


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray


def learn_lexicon(sample: DataFrame, insults: list[str] = INSULTS) -> Lexicon:
    """Which words of ``sample (text, toxic)`` mark toxic documents, and which near misses
    of insults do not.

    A word counts once for each word it follows, so copies of one toxic text do not
    turn all of its words into terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                words = _WORD.findall((text.as_py() or "").lower())
                pairs = [(a, w) for a, w in set(zip(words, words[1:], strict=False)) if 4 <= len(w) <= 40]
                after, word = zip(*pairs, strict=True) if pairs else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(after, pa.string()),
                                                  pa.array([toxic.as_py()] * len(word), pa.int32())], names=["word", "after", "toxic"])

    pairs = sample.select("text", F.col("toxic").cast("int")).mapInArrow(run, "word string, after string, toxic int")
    places = pairs.groupBy("word", "after").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("always"))
    counted = materialize(places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("always")).alias("clean")))
    chosen = counted.where((F.col("toxic") >= LEAST_PLACES) & (F.col("toxic") >= LEAST_TOXIC_SHARE * (F.col("toxic") + F.col("clean"))))
    near = FuzzyLexicon(insults)

    def near_misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missed = [w for w in batch.column("word").to_pylist() if (near.find(w) or (w, 0))[1]]
            yield pa.RecordBatch.from_arrays([pa.array(missed, pa.string())], names=["word"])

    ordinary = counted.where("clean > 0").select("word").mapInArrow(near_misses, "word string")
    learned, known = (sorted(r.word for r in df.select("word").collect()) for df in (chosen, ordinary))  # bounded by the sample
    return Lexicon(insults, learned, known)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model of at most ``sample_rows`` labelled documents among the ``usable`` ones, drawn
    by a hash of their id."""
    chosen = (labels.where("doc_id is not null and toxic is not null").where(usable)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", "toxic"))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    lexicon = learn_lexicon(sample)
    found = find_abuse(sample, lexicon).toPandas().sort_values("doc_id", kind="stable")
    if not len(found):
        return ToxicityModel(lexicon, np.array([-3.0, 5.0, 0.5, 1.0]))  # no labels: any aimed insult counts
    return ToxicityModel(lexicon, fit_logistic(np.stack(list(found.findings)), found.toxic.to_numpy(np.float64)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` but for ``text``, with ``score`` (0 to 1).  A null text
    scores as an empty one."""
    linear = F.lit(float(model.weights[0]))
    for k, weight in enumerate(model.weights[1:]):
        linear = linear + float(weight) * F.col("findings")[k]
    return find_abuse(docs, model.lexicon).withColumn("score", 1 / (1 + F.exp(-linear))).drop("findings")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by their id, is never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, folder, "labels"), ~held_out())
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
