"""Test hyperdimensional embeddings against a naive n-gram vector sum, and check held-out accuracy."""

import zlib

import numpy as np
import pytest
import regex
from numpy.linalg import norm

from shelfcast.llm import language
from shelfcast.llm.language import HypervectorSpace, LanguageModel
from shelfcast.llm.queries import language_predictions
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_path, collect_sorted

# The first two languages share an alphabet and differ only in letter order.
SYLLABLES = {"open": "ka lo mi", "closed": "alk omi ikl", "cyrillic": "да ну вот же"}


def reference_embedding(space, text):
    embedding = np.zeros(space.dimensions, int)
    normalized = regex.sub(
        r"[^\p{L}\p{M}]+", " ", "".join(letter.lower()[0] for letter in f" {text} ")
    )
    bits = np.unpackbits(
        space.letter_vectors(np.array([ord(letter) for letter in normalized])).view(
            np.uint8
        ),
        axis=1,
    )
    vectors = 1 - 2 * bits.astype(int)
    for end in range(
        space.ngram_length - 1, len(normalized) if regex.search(r"\p{L}", text) else 0
    ):
        embedding += np.prod(
            [
                np.roll(vectors[end - offset], 64 * offset)
                for offset in range(space.ngram_length)
            ],
            axis=0,
        )
    return embedding


@pytest.fixture(scope="module")
def training(spark):
    labels = list(SYLLABLES) * 10
    texts = [
        generate_text(seed, 60, SYLLABLES[label]) for seed, label in enumerate(labels)
    ]
    return documents(
        spark,
        [*texts, None, "12", "unlabelled"],
        lang=[*labels, "open", "wordless", None],
    )


@pytest.mark.parametrize("length", [1, 3, 4])
def test_bundled_vectors_match_reference_embeddings(length, monkeypatch):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 50)
    monkeypatch.setattr(language, "_NGRAMS_AT_ONCE", 7)
    space = HypervectorSpace(256, length)
    texts = [*edge_case_texts()[1:7], "a", "1 \u0301", generate_text(1, 40)]
    expected = [reference_embedding(space, text) for text in texts]
    assert np.array_equal(
        space.bundle(texts, np.arange(len(texts)), len(texts)), expected
    )


def test_classifies_unseen_text_and_returns_und_without_letters(spark, training):
    model = LanguageModel.fit(with_conflicting_columns(training))
    assert model.languages == sorted(SYLLABLES)
    texts = [
        generate_text(50, 6, syllables).upper() for syllables in SYLLABLES.values()
    ] + ["42 + 1 😀", *edge_case_texts()]
    unseen_df = with_conflicting_columns(
        documents(spark, texts, lang=["closed"] * len(texts))
    )
    rows = collect_sorted(model.predict(unseen_df.union(unseen_df)))
    assert rows[::2] == rows[1::2]
    _, labels, scores = zip(*rows[::2])
    assert (
        labels[:7] == (*SYLLABLES, "und", "und", "und", "und")
        and "und" not in labels[7:]
    )
    assert (
        labels[-1] == "open"
        and scores[3:7] == (0, 0, 0, 0)
        and all(0 <= score <= 1 for score in scores)
    )


def test_query_matches_reference_cosine_classifier(spark, training, tmp_path):
    training.write.parquet(f"{tmp_path}/documents.parquet")
    rows = training.collect()
    prototypes = dict.fromkeys(SYLLABLES, 0)
    embeddings = [
        reference_embedding(HypervectorSpace(), row.text or "") for row in rows
    ]
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows]
    for row, embedding, is_held_out in zip(rows, embeddings, held_out):
        if row.lang in prototypes and not is_held_out:
            prototypes[row.lang] = prototypes[row.lang] + embedding

    def classify(vector):
        return max(
            (vector @ prototype / norm(vector) / norm(prototype), label)
            for label, prototype in prototypes.items()
        )

    scores, labels = zip(
        *(classify(vector) if vector.any() else (0, "und") for vector in embeddings)
    )
    _, *actual = zip(*collect_sorted(language_predictions(spark, str(tmp_path))))
    assert any(held_out) and actual == [tuple(held_out), labels, pytest.approx(scores)]


def test_prototypes_do_not_depend_on_partitioning(training):
    single_partition, multi_partition = (
        LanguageModel.fit(training.repartition(count)).prototypes for count in (1, 7)
    )
    assert np.array_equal(single_partition, multi_partition)


def test_empty_tables_and_too_many_languages(spark, training):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert collect_sorted(
        empty_model.predict(documents(spark, ["word"], ids=[None]))
    ) == [(None, "und", 0.0)]
    assert empty_model.predict(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(training, max_languages=2)


def test_query_is_accurate_on_held_out_documents(spark):
    data_path = sample_data_path("sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_path, "documents")
    }
    rows = language_predictions(spark, data_path).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and 0.15 < len(is_correct) / len(rows) < 0.25
        and np.mean(is_correct) > 0.98
    )
