"""Tests for the kernel against its definition and the classifier against held-out labels. Insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hearthmart.llm import queries
from hearthmart.llm.rows import read_table
from hearthmart.llm.string_kernel import DECAY, MAX_SKIPPED, POWER, LandmarkIndex
from hearthmart.llm.toxicity import sentences_of, train, with_toxicity
from tests.llm.support import assert_clashing_columns_preserved, documents, random_text
from tests.support import make_dataframe, collect_rows

INSULTS = ["nincompoop", "blockhead", "numbskull"]
HARD_NEGATIVES = ["blockade", "numbers", "skull", "head", "income"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on single-sentence documents, including edge-case rows and labels."""
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    words = [rng.choice(INSULTS if toxic else HARD_NEGATIVES) for _, toxic in labels]
    rows = [
        (n, f"{random_text(n, 4)} {word} {random_text(-n, 3)}.")
        for n, word in enumerate(words)
    ]
    rows += [(600, None), (601, ""), (None, "blockhead"), rows[0], (602, "blockhead")]
    labels += [(600, 1), (601, 0), (None, 0), (0, 0), (602, None), (999, 1)]
    return train(documents(spark, rows), make_dataframe(spark, LABELS_SCHEMA, labels))


def test_kernel_matches_definition():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED:
                weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return weights

    def dot(a, b):
        return sum(
            weight * extract_features(b)[subsequence]
            for subsequence, weight in extract_features(a).items()
        )

    words = [
        "a",
        "aaaaaa",
        "banana",
        "bandana",
        "ñandú",
        "𠀀𠀀",
        "blockhead",
        "blocxkhead",
    ]
    expected = [
        [(dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))) ** POWER for b in words[1:]]
        for a in words
    ]
    landmarks = LandmarkIndex(words[1:])
    assert landmarks.kernel(words) == pytest.approx(np.array(expected), abs=1e-5)
    embeddings = landmarks.kernel(words[1:]) @ landmarks.nystroem_map()
    assert embeddings @ embeddings.T == pytest.approx(np.array(expected[1:]), abs=1e-4)


def test_tokenization_joins_spelled_out_words_and_does_not_truncate():
    assert sentences_of("You F.O.O.L! A d o l t\nx y") == [
        ("you", "fool"),
        ("adolt",),
        ("x", "y"),
    ]
    long_word = random_text(1, 500).replace(" ", "")
    assert "".join(map("".join, sentences_of(long_word))) == long_word


def test_flags_obfuscated_insults_but_not_hard_negatives(spark, model):
    toxic = [
        "BLOCKHEAD",
        "blocxkhead",
        "numbbskull",
        "n-u-m-b-s-k-u-l-l",
        "b l o c k h e a d",
        "nin*com*pooop",
    ]
    clean = [*HARD_NEGATIVES, "block head skull", "compote", "blockade " * 200]
    expected = {f"what {word} indeed": int(word in toxic) for word in toxic + clean}
    assert (
        dict(
            collect_rows(
                with_toxicity(documents(spark, enumerate(expected)), model),
                "text",
                "predicted",
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "uses, landmarks", [(3, 256), (12, 3)], ids=["rare", "more than the landmarks"]
)
def test_every_labelled_insult_is_learned(spark, uses, landmarks):
    extra_insults = ["dunderpate", "lackwit", "mooncalf", "saddlegoose"]
    words = INSULTS * 20 + extra_insults * uses + HARD_NEGATIVES * 100
    docs_df = documents(
        spark,
        [
            (n, f"{random_text(n, 4)} {word} {random_text(9000 + n, 3)}.")
            for n, word in enumerate(words)
        ],
    )
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, int(word not in HARD_NEGATIVES)) for n, word in enumerate(words)],
    )
    expected = {
        f"what {word} indeed": int(word not in HARD_NEGATIVES) for word in words
    }
    scored_df = with_toxicity(
        documents(spark, enumerate(expected)),
        train(docs_df, labels_df, landmarks=landmarks),
    )
    assert dict(collect_rows(scored_df, "text", "predicted")) == expected


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(7, 200_000)
    cases = [
        (1, None, 0),
        (2, "", 0),
        (3, "?!", 0),
        (None, "numbskull", 1),
        (None, "numbskull", 1),
    ]
    cases += [
        (4, long_text, 0),
        (5, f"{long_text} blockhead. numbskull", 1),
        (6, "z" * 500_000, 0),
    ]
    scored_df = with_toxicity(documents(spark, [case[:2] for case in cases]), model)
    actual = collect_rows(scored_df, "doc_id", "predicted", "score")
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, predicted) for doc_id, _, predicted in cases
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, predicted, score in actual
    )
    assert_clashing_columns_preserved(scored_df)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]], ids=str)
def test_predicts_non_toxic_with_empty_or_single_class_labels(spark, labels):
    docs_df = documents(spark, [(1, "blockhead")])
    assert collect_rows(
        with_toxicity(
            docs_df, train(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels))
        ),
        "predicted",
    ) == [(0,)]


def test_held_out_precision_and_recall(spark, large_data_dir):
    scored_df = queries.toxicity_scores(spark, large_data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, large_data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_rows(labelled_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, medium_data_dir, tmp_path
):
    read_table(spark, medium_data_dir, "documents").select(
        "doc_id", "text"
    ).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = f"if({queries.HELD_OUT}, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, medium_data_dir, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_scores, new_scores = (
        dict(collect_rows(queries.toxicity_scores(spark, data_dir), "doc_id", "score"))
        for data_dir in (medium_data_dir, str(tmp_path))
    )
    assert (
        new_scores == pytest.approx(baseline_scores, abs=1e-4)
        and max(baseline_scores.values()) > 0.9
    )
