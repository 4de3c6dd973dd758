"""Language identification with hyperdimensional n-gram profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram is encoded by binding its letters: each
vector is rotated by its distance from the end, and the results are multiplied elementwise. A text's
profile bundles (sums) its n-gram vectors, and a language's prototype bundles all of its texts. The
predicted language is the one whose prototype has the highest cosine similarity.

Letters are lowercased, and each run of other characters is collapsed to one space. Bundles are integer
sums, so the model does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, posexplode

from shelfcast.llm.arrays import iter_bounded_slices, map_slices, splitmix64
from shelfcast.llm.texts import or_empty

UNDETERMINED_LANGUAGE = "und"

# Limiting the texts per slice limits the distinct n-grams, which keeps the count matrix small.
_SLICE_BYTES, _SLICE_TEXTS = 1 << 18, 256
_LETTERS_AT_ONCE, _NGRAMS_AT_ONCE = 1 << 20, 1024
_SPACE = ord(" ")


@dataclass(frozen=True)
class HypervectorSpace:
    """The vector space used to encode and compare texts."""

    dimensions: int = 2048
    ngram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 1 <= self.ngram_length <= self.dimensions // 64:
            raise ValueError(
                "dimensions come in multiples of 64, at least one per letter of an n-gram"
            )

    def bundle(
        self, texts: list[str], group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the n-gram vectors of the texts in each group, skipping texts with no letters."""
        alphabet, letters, text_ids = _encode_letters(texts)
        vectors = self.letter_vectors(alphabet)
        last_offset = self.ngram_length - 1
        sums = np.zeros((n_groups, self.dimensions), np.int64)
        for chunk_start in range(0, len(letters) - last_offset, _LETTERS_AT_ONCE):
            starts = np.arange(
                chunk_start,
                min(chunk_start + _LETTERS_AT_ONCE, len(letters) - last_offset),
            )
            starts = starts[text_ids[starts] == text_ids[starts + last_offset]]
            ngrams, ngram_ids = _distinct_ngrams(
                letters, starts, self.ngram_length, len(alphabet)
            )
            sums += _bundle_ngrams(
                vectors,
                ngrams,
                ngram_ids * n_groups + group_ids[text_ids[starts]],
                n_groups,
            )
        return sums

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return each letter's vector packed into 64-bit words, where a set bit represents -1."""
        n_words = self.dimensions // 64
        word_ids = (code_points[:, None] * n_words + np.arange(n_words)).astype(
            np.uint64
        )
        return splitmix64(word_ids ^ splitmix64(np.array([self.seed])))


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-prototype classifier with one prototype per language, ordered by language name."""

    space: HypervectorSpace
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        space: HypervectorSpace = HypervectorSpace(),
        max_languages: int = 1000,
    ) -> LanguageModel:
        """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

        Each task returns one partial sum per language. Raises ``ValueError`` if there are more than
        ``max_languages`` labels, because the prototypes are serialized to every task.
        """

        def bundle_languages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(int)
            for batch in batches:
                for row_slice in iter_bounded_slices(batch["text"], _LETTERS_AT_ONCE):
                    labels = batch["lang"][row_slice].dictionary_encode()
                    names = labels.dictionary.to_pylist()
                    texts = batch["text"][row_slice].to_pylist()
                    sums = space.bundle(texts, labels.indices.to_numpy(), len(names))
                    for name, vector in zip(names, sums):
                        totals[name] += vector
            if totals:
                yield pa.record_batch(
                    {"lang": list(totals), "vector": list(totals.values())}
                )

        labelled = docs.select(
            col("lang").cast("string"), _sanitize_utf8("text").alias("text")
        ).dropna()
        if labelled.select("lang").distinct().count() > max_languages:
            raise ValueError(f"the rows have more than {max_languages} languages")
        partial_sums = labelled.mapInArrow(
            bundle_languages, "lang string, vector array<long>"
        )
        exploded = partial_sums.select("lang", posexplode("vector"))
        sums = exploded.groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
        sums = sums.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
        prototypes = sums["sum"].to_numpy().reshape(-1, space.dimensions)
        nonzero_rows = np.flatnonzero(prototypes.any(axis=1))
        return cls(
            space,
            sums["lang"].take(nonzero_rows * space.dimensions).to_pylist(),
            prototypes[nonzero_rows],
        )

    def language_of(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity to its prototype clipped at 0.

        Texts that are null, have no letters or are shorter than an n-gram get ``und`` with score 0, as
        do all texts if the model has no languages. Ties go to the first language by name.
        """

        @arrow_udf("lang_pred string, score double")
        def language(texts: pa.Array) -> pa.Array:
            starts = range(0, len(texts), _SLICE_TEXTS)
            chunks = (texts[start : start + _SLICE_TEXTS] for start in starts)
            return pa.concat_arrays(
                [map_slices(self._nearest, chunk, _SLICE_BYTES) for chunk in chunks]
            )

        return language(_sanitize_utf8(text))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full ``text``.

        Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
        """
        language = self.language_of("text").alias("language")
        return docs.select("doc_id", language).select("doc_id", "language.*")

    def _nearest(self, texts: pa.Array) -> pa.Array:
        profiles = self.space.bundle(
            texts.to_pylist(), np.arange(len(texts)), len(texts)
        ).astype(float)
        prototypes = self.prototypes.astype(float)
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
        )
        # Column 0 is the ``und`` fallback, selected only when no cosine similarity is defined.
        cosines = np.full((len(texts), 1 + len(prototypes)), -np.inf)
        np.divide(profiles @ prototypes.T, norms, out=cosines[:, 1:], where=norms > 0)
        predictions = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            cosines.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, cosines.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(or_empty(text))


def _encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code point alphabet, letter ids and text id per letter, skipping texts with no letters."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    unique_codes, char_ids = _factorize(
        code_points, int(code_points.max(initial=0)) + 1
    )
    categories = np.array([unicodedata.category(chr(code))[0] for code in unique_codes])
    normalized = [
        ord(chr(code).lower()[0]) if cat in "LM" else _SPACE
        for code, cat in zip(unique_codes, categories)
    ]
    alphabet, char_to_letter = np.unique(
        np.array(normalized, np.int64), return_inverse=True
    )
    letters = char_to_letter.astype(np.int32)[char_ids]
    has_letter = np.zeros(len(texts), bool)
    has_letter[text_ids[(categories == "L")[char_ids]]] = True
    # Space is the lowest code point in the alphabet, so its letter id is 0.
    keep_mask = has_letter[text_ids]
    keep_mask[1:] &= ((letters[1:] | letters[:-1]) != 0) | (
        text_ids[1:] != text_ids[:-1]
    )
    return alphabet, letters[keep_mask], text_ids[keep_mask]


def _factorize(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. All values must be below ``limit``."""
    if limit > 8 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(limit, bool)
    is_present[values] = True
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[values]


def _distinct_ngrams(
    letters: np.ndarray, starts: np.ndarray, length: int, n_letters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of letter ids, and the n-gram id at each start position."""
    ngrams = np.arange(n_letters)[:, None]
    ngram_ids = letters[starts].astype(np.int64)
    for offset in range(1, length):
        codes, ngram_ids = _factorize(
            ngram_ids * n_letters + letters[starts + offset], len(ngrams) * n_letters
        )
        ngrams = np.column_stack([ngrams[codes // n_letters], codes % n_letters])
    return ngrams, ngram_ids


def _bundle_ngrams(
    letter_vectors: np.ndarray, ngrams: np.ndarray, flat_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum count-weighted n-gram vectors per group. Each occurrence is ``ngram_id * n_groups + group_id``."""
    flat_ids, sums = np.sort(flat_ids), 0
    for chunk_start in range(0, len(ngrams), _NGRAMS_AT_ONCE):
        bits = _bind_ngrams(
            letter_vectors, ngrams[chunk_start : chunk_start + _NGRAMS_AT_ONCE]
        )
        offset = chunk_start * n_groups
        size = len(bits) * n_groups
        local_ids = (
            flat_ids[slice(*np.searchsorted(flat_ids, [offset, offset + size]))]
            - offset
        )
        counts = (
            np.bincount(local_ids, minlength=size)
            .reshape(-1, n_groups)
            .T.astype(np.float32)
        )
        # float32 is exact here because fewer than 2 ** 24 letters are summed at a time.
        sums += counts.sum(axis=1, keepdims=True) - 2 * (
            counts @ bits.astype(np.float32)
        )
    return np.asarray(sums, np.int64)


def _bind_ngrams(letter_vectors: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the n-gram vectors with one bit per dimension. XOR on bits is multiplication on +1 and -1."""
    bound = letter_vectors[ngrams[:, 0]]
    for letters in ngrams.T[1:]:
        bound = np.roll(bound, 1, axis=1) ^ letter_vectors[letters]
    return np.unpackbits(bound.view(np.uint8), axis=1)
