"""Toxicity classification using a sentence-level SVM with a subsequence string kernel and Nystroem landmarks.

The sentence kernel is the sum of the string kernel over all pairs of the two sentences' distinct words. Since
landmarks are single words, a sentence's margin is a sum over its words, and a task scores each distinct word once.

Labels are per document, and most sentences in a toxic document are harmless. Training therefore starts by
selecting the words most predictive of the label. These become landmarks, and sentences in toxic documents that
contain one are labelled toxic. A toxic document with none of them contributes its own most predictive word.
Sentences in clean documents are labelled clean. Each round of hard negative mining adds the highest-scoring
clean sentences to the training set, and their highest-weighted words to the landmarks.
"""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from heapq import nlargest
from itertools import batched, chain
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    desc,
    exp,
    expr,
    lit,
    row_number,
    split,
    xxhash64,
)

from hearthmart.llm.rows import iter_batch_slices, unicode_texts
from hearthmart.llm.string_kernel import LandmarkIndex
from hearthmart.operators.frames import aggregate, union_all, with_scalar_columns
from hearthmart.sources.scratch import materialize

# Training limits: labelled documents per class, training sentences of each kind, and landmarks.
# Each toxic document not covered by these landmarks adds at most one more.
SAMPLE_DOCUMENTS = 4000
SAMPLE_SENTENCES = 8000
NUM_LANDMARKS = 256

_MINING_ROUNDS = 2
_COST = 1.0
# The bias is fixed so that a sentence with no similarity to any landmark is classified clean by a full margin.
_BIAS = -1.0
# A text's raw score is the mean margin of this many top-scoring sentences, each capped at _FULL_MARGIN.
_TOP_SENTENCES = 3
_FULL_MARGIN = 4.0
# A word is significant if the probability of its counts arising by chance is below e^-10.
_MIN_SURPRISAL = 10
_STEM_CHARS = 5
_CANDIDATE_WORDS = 50_000
_WORD_CACHE_SIZE = 400_000

# Longer words and sentences are split, which bounds their size without dropping any text.
_WORD_CHARS, _SENTENCE_WORDS = 24, 40
_SENTENCE_END = re.compile(r"[.!?] |\n")
_SYMBOLS = re.compile(r"[^\w\s]")
_SPELLED_OUT = re.compile(r" \w(?: \w\b){2,}")
_LONG_WORD = re.compile(rf".{{1,{_WORD_CHARS}}}")

Sentence = Sequence[str]


def sentences_of(text: str) -> list[Sentence]:
    """Split `text` into sentences of distinct lowercase words, rejoining spellings like `i.d.i.o.t` and `i d i o t`."""
    normalized = _SYMBOLS.sub("", " " + _SENTENCE_END.sub("\n ", text.lower())).replace(
        "_", ""
    )
    joined = _SPELLED_OUT.sub(lambda match: " " + match[0].replace(" ", ""), normalized)
    sentences = []
    for words in filter(None, map(str.split, joined.split("\n"))):
        if max(map(len, words)) > _WORD_CHARS:
            words = [piece for word in words for piece in _LONG_WORD.findall(word)]
        sentences += batched(dict.fromkeys(words), _SENTENCE_WORDS)
    return sentences


@dataclass(frozen=True)
class ToxicityModel:
    """SVM landmarks and `weights`, with the Platt scaling parameters that convert raw scores to probabilities."""

    landmarks: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    slope: float = 1.0
    intercept: float = 0.0

    def evidence(self, text: str) -> Column:
        """Return the raw score for the named column: the mean margin of its top-scoring distinct sentences."""

        @arrow_udf("double")
        def compute_raw_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _ToxicityScorer(self)
            for batch in iter_batch_slices(batches):
                yield pa.array(
                    scorer.evidence(
                        [sentences_of(text) for text in unicode_texts(batch)]
                    ),
                    pa.float64(),
                )

        return compute_raw_scores(text)

    def score(self, text: str = "text") -> Column:
        """Return the probability that the text in the named column is toxic."""
        return 1 / (1 + exp(-(self.slope * self.evidence(text) + self.intercept)))


class _ToxicityScorer:
    """Scores texts with a model, caching per-word weights."""

    def __init__(self, model: ToxicityModel):
        self._landmarks = LandmarkIndex(model.landmarks)
        self._weights = np.array(model.weights)
        self._known: dict[str, float] = {}

    def word_weights(self, sentences: Iterable[Sentence]) -> dict[str, float]:
        """Return each word's contribution to the margin. The result may also include previously cached words."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        uncached = list(set(chain.from_iterable(sentences)).difference(self._known))
        self._known.update(
            zip(
                uncached,
                self._landmarks.weighted_sums(uncached, self._weights).tolist(),
            )
        )
        return self._known

    def evidence(self, texts: Sequence[Sequence[Sentence]]) -> list[float]:
        get_weight = self.word_weights(chain.from_iterable(texts)).__getitem__
        sums = (
            {sum(map(get_weight, words)) for words in sentences} or {0.0}
            for sentences in texts
        )
        top_sums = (nlargest(_TOP_SENTENCES, totals) for totals in sums)
        return [
            fmean([min(max(total, 0) + _BIAS, _FULL_MARGIN) for total in totals])
            for totals in top_sums
        ]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample up to `per_class` ids per class and return their distinct texts with `sentences` and the `toxic` label."""

    @arrow_udf("array<string>")
    def split_sentences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_batch_slices(batches):
            texts = map(sentences_of, unicode_texts(batch))
            yield pa.array(
                [list(map(" ".join, sentences)) for sentences in texts],
                pa.list_(pa.string()),
            )

    classes = (labels.filter(condition) for condition in ("toxic", "NOT toxic"))
    sampled_ids = union_all(
        ids.orderBy(xxhash64("doc_id")).limit(per_class) for ids in classes
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .select("text", "toxic")
    )
    distinct_texts = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    ).distinct()
    return distinct_texts.select(
        "*",
        xxhash64("text").alias("text_hash"),
        split_sentences("text").alias("sentences"),
    )


def _is_significant_sql(hits: str, total: str) -> str:
    """Build a SQL predicate that the toxic rate `hits / total` is well above `base` and statistically significant."""
    rate = f"{hits} / {total}"
    surprisal = f"{hits} * ln({rate} / base) + coalesce(({total} - {hits}) * ln((1 - {rate}) / (1 - base)), 0)"
    return f"{rate} >= (1 + base) / 2 AND {surprisal} >= {_MIN_SURPRISAL}"


def _compute_word_stats(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the words of each toxic text, and the toxic (`hits`) and total (`texts`) text counts per word and stem."""
    distinct_words = "explode(array_distinct(flatten(transform(sentences, sentence -> split(sentence, ' '))))) AS word"
    doc_words = sample.selectExpr("text_hash", "toxic", distinct_words)
    counts = aggregate(
        doc_words, ["word"], "count_if(toxic) AS hits", "count(*) AS texts"
    )
    stem_window = f"PARTITION BY left(word, {_STEM_CHARS})"
    stem_counts = (
        f"sum({name}) OVER ({stem_window}) AS stem_{name}" for name in ("hits", "texts")
    )
    base_rate = sample.selectExpr("(count_if(toxic) + 1) / (count(*) + 2) AS base")
    stats = with_scalar_columns(
        counts.selectExpr("*", *stem_counts, "hits / (texts + 5) AS purity"), base_rate
    )
    return doc_words.filter("toxic").drop("toxic"), materialize(
        stats.filter("hits > 0")
    )


def _select_toxic_words(
    doc_words: DataFrame, stats: DataFrame, limit: int
) -> list[str]:
    """Select words significantly associated with toxicity that rank in the top three of at least one toxic text.

    The rank condition excludes harmless words from a toxic text with many near-duplicates. A word that is too
    rare to test but never occurs in clean texts is tested on the counts of its stem (prefix) instead.
    """
    significant = stats.filter(
        f"{_is_significant_sql('hits', 'texts')} OR hits = texts AND {_is_significant_sql('stem_hits', 'stem_texts')}"
    )
    order = (desc("purity"), "word")
    candidates = (
        significant.orderBy(*order).limit(_CANDIDATE_WORDS).select("word", "purity")
    )
    rank = row_number().over(Window.partitionBy("text_hash").orderBy(*order))
    top_words = (
        doc_words.join(broadcast(candidates), "word")
        .withColumn("place", rank)
        .filter("place <= 3")
    )
    ranked = aggregate(top_words, ["word", "purity"], "min(place) AS place").orderBy(
        "place", *order
    )
    return [row.word for row in ranked.limit(limit).collect()]


def _select_fallback_words(
    doc_words: DataFrame, stats: DataFrame, toxic_words: list[str]
) -> list[str]:
    """Select the most predictive word of each toxic text without `toxic_words`, skipping words common in clean texts."""
    uncovered = doc_words.join(
        doc_words.filter(col("word").isin(toxic_words)), "text_hash", "left_anti"
    )
    candidates = uncovered.join(stats.filter("hits / texts >= (1 + base) / 2"), "word")
    best = aggregate(
        candidates,
        ["text_hash"],
        "max(struct(purity, stem_hits / (stem_texts + 5), word)).word AS word",
    )
    return sorted(row.word for row in best.select("word").distinct().collect())


def _take_sentences(
    sentences: DataFrame, sort_key: Column, limit: int
) -> list[Sentence]:
    selected = (
        sentences.select("sentence", sort_key.alias("place"))
        .orderBy("place", "sentence")
        .limit(limit)
    )
    return [row.sentence.split() for row in selected.collect()]


def _obfuscate_sentences(
    sentences: Iterable[Sentence], toxic_words: set[str]
) -> list[Sentence]:
    """Return augmented sentences with `*` inserted into each toxic word, so the model learns to match variants."""
    rng = random.Random(0)

    def obfuscate(word: str) -> str:
        # An insertion near the middle breaks the most subsequences, so milder obfuscations are covered too.
        position = round(len(word) * rng.uniform(0.25, 0.75))
        return f"{word[:position]}*{word[position:]}"

    return [
        [obfuscate(word) if word in toxic_words else word for word in words]
        for words in sentences
    ]


def _fit_svm(
    words: Sequence[str], toxic: list[Sentence], clean: list[Sentence]
) -> ToxicityModel:
    """Minimise the squared hinge loss over the Nystroem features with Newton's method (Keerthi and DeCoste, 2005)."""
    landmarks = LandmarkIndex(words)
    nystroem = landmarks.nystroem_map()
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    features = np.empty((len(labels), nystroem.shape[1]))
    for rows in map(list, batched(range(len(labels)), 2000)):
        sentences = (toxic + clean)[rows[0] : rows[-1] + 1]
        vocabulary, word_indices = np.unique(
            list(chain.from_iterable(sentences)), return_inverse=True
        )
        starts = np.cumsum([0, *map(len, sentences[:-1])])
        features[rows] = (
            np.add.reduceat(landmarks.kernel(vocabulary.tolist())[word_indices], starts)
            @ nystroem
        )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / _COST
            + np.square(np.maximum(1 - labels * (features @ weights + _BIAS), 0)).sum()
        )

    weights, ridge = np.zeros(features.shape[1]), np.eye(features.shape[1]) / _COST
    for _ in range(50):
        violates_margin = labels * (features @ weights + _BIAS) < 1
        support = features[violates_margin]
        step = (
            np.linalg.solve(
                support.T @ support + ridge,
                support.T @ (labels[violates_margin] - _BIAS),
            )
            - weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(5)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(tuple(words), tuple((nystroem @ weights).tolist()))


def _mine_hard_negatives(
    model: ToxicityModel, clean: list[Sentence], limit: int
) -> list[str]:
    """Return the highest-weighted words in the clean sentences that are not already landmarks."""
    weights = _ToxicityScorer(model).word_weights(clean)
    return nlargest(limit, sorted(weights.keys() - model.landmarks), key=weights.get)


def _calibrate(
    model: ToxicityModel,
    sample: DataFrame,
    obfuscated: list[Sentence],
    toxic_share: float,
) -> ToxicityModel:
    """Fit Platt scaling on the sampled texts and obfuscated sentences, reweighting classes to their true priors."""
    histogram = sample.groupBy(
        F.round(model.evidence("text"), 2), col("toxic").cast("int")
    ).count()
    obfuscated_rows = [
        (score, 1, 1)
        for score in _ToxicityScorer(model).evidence([[words] for words in obfuscated])
    ]
    raw_scores, toxic, weights = np.array(
        sorted(histogram.collect()) + obfuscated_rows, float
    ).T
    class_counts = np.where(toxic, weights @ toxic, weights @ (1 - toxic))
    targets = np.abs(toxic - 1 / (class_counts + 2))
    weights *= (
        weights.sum() * np.where(toxic, toxic_share, 1 - toxic_share) / class_counts
    )
    design = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + 0.1 * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design.T @ (weights * (targets - probs)) - 0.1 * coefs
        )
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_sentences: int = SAMPLE_SENTENCES,
    landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a model on the texts in `docs`, which may be single sentences, and `labels` with `doc_id` and `toxic`.

    Up to `sample_documents` ids per class are sampled by hash, so training is deterministic. Their texts stay on
    the executors; the SVM is fitted on at most four times `sample_sentences` short sentences. Each sampled toxic
    text whose toxic words are too rare to be selected adds at most one landmark beyond the `landmarks` limit.

    Null labels, null ids and ids without a document are ignored. An id with several labels is toxic if any of them
    is. If no word separates the classes, as with too few labels or a single class, every text is predicted clean.
    """
    labels_by_id = aggregate(
        labels.filter("toxic IS NOT NULL"),
        ["doc_id"],
        "bool_or(boolean(toxic)) AS toxic",
    )
    doc_labels = materialize(
        labels_by_id.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = materialize(_sample_labelled_texts(docs, doc_labels, sample_documents))
    # Mining makes clean training texts score lower than unseen ones, so hold out a third of them for calibration.
    train_df, calibration_df = (
        sample.filter(f"toxic OR text_hash % 3 {op} 0") for op in ("<>", "=")
    )
    doc_words, stats = _compute_word_stats(train_df)
    toxic_words = _select_toxic_words(doc_words, stats, landmarks * 2 // 3)
    if not toxic_words:
        return ToxicityModel()
    landmarks_per_round = (landmarks - len(toxic_words)) // _MINING_ROUNDS
    toxic_words += _select_fallback_words(doc_words, stats, toxic_words)
    sentences = train_df.selectExpr(
        "toxic", "explode(array_distinct(sentences)) AS sentence"
    )
    toxic_df = sentences.filter(
        col("toxic") & arrays_overlap(split("sentence", " "), lit(toxic_words))
    )
    clean_df = sentences.filter("NOT toxic")
    toxic, clean = (
        _take_sentences(df.distinct(), xxhash64("sentence"), sample_sentences)
        for df in (toxic_df, clean_df)
    )
    obfuscated = _obfuscate_sentences(toxic, set(toxic_words))
    toxic += obfuscated
    model = _fit_svm(toxic_words, toxic, clean)
    for _ in range(_MINING_ROUNDS):
        hard_negatives = _take_sentences(
            clean_df, -model.evidence("sentence"), sample_sentences // _MINING_ROUNDS
        )
        new_landmarks = _mine_hard_negatives(model, hard_negatives, landmarks_per_round)
        clean += hard_negatives
        model = _fit_svm([*model.landmarks, *new_landmarks], toxic, clean)
    return _calibrate(
        model,
        calibration_df,
        obfuscated,
        toxic_share=doc_labels.selectExpr("avg(int(toxic))").first()[0],
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity `score` of each full `text`, and `predicted`, which is 1 if the score is at least 0.5.

    Rows are scored on their text alone with no shuffle, so ids and duplicates have no effect. Null and empty
    texts score as clean. Adding clean sentences never lowers the score of a text with three or more sentences.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", expr("int(score >= 0.5)")
    )
