"""Toxicity scoring based on clauses that match a weighted finite-state grammar.

The grammar in ``clause_grammar`` is fixed. Its lexicon of insults and harm verbs, in any language,
and the calibration from matched evidence to a score are learned from labelled documents. Both are
computed over all labelled rows. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm import clause_grammar as classes
from shelfcast.llm.arrays import map_slices, sizes_to_offsets
from shelfcast.llm.clause_grammar import GrammarConfig, Transducer
from shelfcast.llm.texts import or_empty
from shelfcast.operators.joins import balanced_join
from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize

# The grammar's function words and punctuation, in English, German, French and Spanish.
FUNCTION_WORDS = {
    classes.INTENSIFIER: "absolute complete total utter such really völlig totaler vraiment sale muy maldito",
    classes.INTENT: "will shall gonna going should i'll we'll werde werden vais allons voy vamos",
    classes.HARM: (
        "kill murder hurt stab shoot strangle torture punch beat "
        "töten ermorden umbringen tuer assassiner frapper matar asesinar pegar"
    ),
    classes.TARGET: "you your you're yourself him her du dich dir tu toi te vous tú eres usted",
    classes.NEGATION: (
        "not no never nobody isn't aren't wasn't don't won't nicht kein keine nie pas jamais nunca"
    ),
    classes.SPEAKER: "i we ich wir je nous yo nosotros",
    classes.REPORT: "said says called wrote claimed shouted threatened sagte nannte dit traité dijo llamó",
    classes.QUOTE: '" “ ” „ « »',
    classes.PAUSE: ", but aber sondern mais pero sino",
    classes.END: ". ! ? ; \n",
}

# Initial insult lexicon, used before any training. Labelled data can override it.
SEED_INSULTS = "idiot moron imbecile jerk scumbag stupid dummkopf trottel abruti crétin idiota estúpido".split()

# Only English contractions stay a single token. Any other apostrophe, as in "d'abruti", starts a new token.
_WORD_PATTERN = r"[\p{L}\p{M}]++(?:'(?:t|ll|re)(?!\p{L}))?"
_TOKEN_PATTERN = _WORD_PATTERN + r'|[.!?;\n,"“”„«»]'
_SLICE_TOKENS = 1 << 18

# Smoothing pseudocounts: toxic documents added for each seed word, and clean documents added for every word.
_SEED_SUPPORT, _PRIOR_CLEAN = 8, 1
_MIN_DOCUMENTS, _EVIDENCE_STEPS = 3, 50


@dataclass(frozen=True)
class LexiconLearningConfig:
    """Settings for learning the insult lexicon by iteratively covering the toxic documents.

    ``votes`` has one entry per iteration: each toxic document votes for that many of its strongest words,
    until it contains ``explained_by`` accepted words. This excludes words that only co-occur with insults
    and caps how many words a heavily duplicated document can add. Ties go to the last word in code-point
    order. Each task holds the whole lexicon, so learning more than ``max_words`` words raises an error.
    """

    votes: Sequence[int] = (1, 2, 6, 6)
    explained_by: int = 3
    max_words: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of insults and harm verbs, with a logistic calibration from evidence to score."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    grammar: GrammarConfig = GrammarConfig()
    bias: float = -3.0
    slope: float = 5.0
    harms: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grammar: GrammarConfig = GrammarConfig(),
        learning: LexiconLearningConfig = LexiconLearningConfig(),
    ) -> ToxicityModel:
        """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

        Null ids and labels are ignored, null text is treated as empty, and conflicting labels resolve to toxic.
        Exact duplicates of a text vote for its words only once. With no labels, the seed model is returned.
        A learned word that usually follows an intent word in toxic texts is classified as a harm verb.
        """
        doc_labels = labels.filter(isnotnull("toxic")).groupBy("doc_id")
        doc_labels = materialize(
            doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        )
        examples = docs.select("doc_id", "text").join(
            broadcast_if_small(doc_labels), "doc_id"
        )
        examples = materialize(
            examples.select(xxhash64("toxic", "text").alias("digest"), "toxic", "text")
        )
        insults = _learn_insults(examples, learning)
        harms = {
            word: insults.pop(word)
            for word in _find_words_after_intent(examples.filter("toxic"), insults)
        }
        model = cls(insults, grammar, harms=harms)
        level = (
            F.round(log1p(model._evidence("text")["evidence"]) * _EVIDENCE_STEPS)
            / _EVIDENCE_STEPS
        )
        doc_levels = examples.select("digest", "toxic", level.alias("level")).distinct()
        level_counts = doc_levels.groupBy("level", "toxic").count()
        return model._calibrated(
            np.array(sorted(level_counts.collect()), float).reshape(-1, 3)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, total clause ``evidence`` and the matched ``n_clauses``.

        Each row, including duplicates, is scored independently on its full ``text``. Null and empty texts
        have no evidence and get the lowest score. Other columns are ignored. Empty input gives empty output.
        """
        matched = docs.select("doc_id", self._evidence("text").alias("matched"))
        odds_against = exp(-self.bias - self.slope * log1p("matched.evidence"))
        return matched.select(
            "doc_id", (1 / (1 + odds_against)).alias("score"), "matched.*"
        )

    def _evidence(self, text_col: str) -> Column:
        lexicon = {
            word: (classes.INSULT, strength) for word, strength in self.insults.items()
        }
        lexicon |= {
            word: (classes.HARM, strength) for word, strength in self.harms.items()
        }
        lexicon |= {
            word: (symbol, 1.0)
            for symbol, words in FUNCTION_WORDS.items()
            for word in words.split(" ")
        }
        vocabulary = pa.array(list(lexicon))
        transducer = self.grammar.compile()
        symbols, strengths = map(np.array, zip(*lexicon.values(), (classes.WORD, 0.0)))
        newline_id = list(lexicon).index("\n")

        def match_slice(tokens: pa.Array) -> pa.Array:
            token_ids = (
                pc.index_in(tokens.flatten(), vocabulary)
                .fill_null(len(vocabulary))
                .to_numpy()
            )
            offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
            token_symbols = _replace_unmatched_quotes(
                symbols[token_ids], np.flatnonzero(token_ids == newline_id)
            )
            return _match_clauses(
                transducer, token_symbols, strengths[token_ids], offsets
            )

        @arrow_udf("evidence double, n_clauses long")
        def match_clauses(tokens: pa.Array) -> pa.Array:
            return map_slices(match_slice, tokens, _SLICE_TOKENS)

        return match_clauses(
            _extract_normalized_matches(
                concat(or_empty(text_col), lit("\n")), _TOKEN_PATTERN
            )
        )

    def _calibrated(self, level_counts: np.ndarray) -> ToxicityModel:
        """Fit the logistic curve to (level, label, count) rows, using the current coefficients as a weak prior."""
        features, (_, toxic, counts) = (
            np.column_stack([np.ones(len(level_counts)), level_counts[:, 0]]),
            level_counts.T,
        )
        prior = coefficients = np.array([self.bias, self.slope])
        for _ in range(200):
            predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
            gradient = (
                features.T @ (counts * (toxic - predicted)) + prior - coefficients
            )
            hessian = features.T * (
                counts * predicted * (1 - predicted)
            ) @ features + np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefficients = coefficients + step / (1 + np.abs(step).max())
        return replace(
            self, bias=float(coefficients[0]), slope=max(float(coefficients[1]), 0.0)
        )


def _extract_normalized_matches(
    text: Column | str, pattern: str, group: int = 0
) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("’"), lit("'")), lit(pattern), group
    )


def _replace_unmatched_quotes(symbols: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    """Pair quotes within each line and replace any unmatched quote with the plain word symbol."""
    quotes = np.flatnonzero(symbols == classes.QUOTE)
    cumulative_counts = np.searchsorted(quotes, line_ends)
    symbols[
        quotes[cumulative_counts[np.diff(cumulative_counts, prepend=0) % 2 == 1] - 1]
    ] = classes.WORD
    return symbols


def _match_clauses(
    transducer: Transducer,
    symbols: np.ndarray,
    strengths: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Run the grammar on clauses that contain an insult or a harm verb, since no others can match."""
    ends = np.flatnonzero(symbols == classes.END)
    triggers = np.flatnonzero((symbols == classes.INSULT) | (symbols == classes.HARM))
    clauses = np.unique(np.searchsorted(ends, triggers))
    starts = np.append(0, ends + 1)[clauses]
    n_open_quotes = (
        np.searchsorted(np.flatnonzero(symbols == classes.QUOTE), starts) % 2
    )

    def score_clause(span: slice, n_open: int) -> float:
        open_quotes = [classes.QUOTE] * n_open
        return transducer.score(
            open_quotes + symbols[span].tolist(),
            [0] * n_open + strengths[span].tolist(),
        )

    weights = np.array(
        list(map(score_clause, map(slice, starts, ends[clauses]), n_open_quotes))
    )
    text_indices = np.searchsorted(offsets, ends[clauses], "right") - 1
    n_texts = len(offsets) - 1
    totals = [
        np.bincount(text_indices, weights, n_texts).astype(float),
        np.bincount(text_indices[weights > 0], None, n_texts),
    ]
    return pa.StructArray.from_arrays(totals, ["evidence", "n_clauses"])


def _learn_insults(
    examples: DataFrame, learning: LexiconLearningConfig
) -> dict[str, float]:
    """Learn insults and their strengths: the smoothed fraction of documents containing each that are toxic."""
    words = array_distinct(
        _extract_normalized_matches(col("text"), _WORD_PATTERN)
    ).alias("words")
    examples = materialize(examples.select("digest", "toxic", words))
    occurrences = examples.select("digest", "toxic", explode("words").alias("word"))
    is_seed = col("word").isin(SEED_INSULTS)
    n_toxic = count_if("toxic") + is_seed.cast("int") * _SEED_SUPPORT
    n_clean = count_if(~col("toxic"))
    word_stats = occurrences.groupBy("word").agg(
        n_toxic.alias("n_toxic"),
        n_clean.alias("n_clean"),
        (n_toxic / (n_toxic + n_clean + _PRIOR_CLEAN)).alias("strength"),
    )
    word_stats = materialize(
        word_stats.filter(col("n_toxic") + col("n_clean") >= _MIN_DOCUMENTS)
    )
    observed_seeds = word_stats.filter(is_seed).select("word", "strength").collect()
    seeds = dict.fromkeys(SEED_INSULTS, 1.0) | dict(observed_seeds)
    insults = {word: strength for word, strength in seeds.items() if strength > 0.5}

    candidates = balanced_join(
        occurrences.filter("toxic"),
        materialize(word_stats.filter("strength > 0.5")),
        ["word"],
    )
    by_strength = sort_array(
        collect_set(struct("strength", "word", "n_clean")), asc=False
    )
    candidates = candidates.groupBy("digest").agg(
        posexplode(by_strength).alias("place", "sign")
    )
    candidates = materialize(candidates.select("digest", "place", "sign.*"))
    doc_sizes = materialize(
        examples.select("digest", "toxic", size("words").alias("size")).distinct()
    )
    n_tested = word_stats.count()
    for n_votes in learning.votes:
        flagged_candidates = candidates.withColumn("is_vote", col("place") < n_votes)
        insults |= _select_next_insults(
            flagged_candidates, doc_sizes, insults, n_tested, learning
        )
    return insults


def _find_words_after_intent(
    examples: DataFrame, lexicon: Mapping[str, float]
) -> list[str]:
    """Return the lexicon words that follow an intent word in over half of the distinct texts containing them."""
    intent_pattern = rf"(?<!\p{{L}})(?:{FUNCTION_WORDS[classes.INTENT].replace(' ', '|')})\h++(?:(?:to|a)\h++)?"
    lexicon_df = broadcast(
        create_literal_df(examples.sparkSession, zip(lexicon), "word string")
    )
    vote_dfs = [
        examples.select("digest", explode(words).alias("word"), lit(vote).alias("vote"))
        for words, vote in (
            (_extract_normalized_matches("text", _WORD_PATTERN), -1),
            (
                _extract_normalized_matches(
                    "text", f"{intent_pattern}({_WORD_PATTERN})", 1
                ),
                2,
            ),
        )
    ]
    vote_totals = (
        DataFrame.union(*vote_dfs)
        .join(lexicon_df, "word")
        .distinct()
        .groupBy("word")
        .sum("vote")
    )
    return sorted(word for word, net_votes in vote_totals.collect() if net_votes > 0)


def _select_next_insults(
    candidates: DataFrame,
    doc_sizes: DataFrame,
    insults: Mapping[str, float],
    n_tested: int,
    learning: LexiconLearningConfig,
) -> dict[str, float]:
    """Select words whose votes from uncovered toxic documents are significant, correcting for ``n_tested`` tests."""
    # Safe to broadcast: at most ``max_words`` rows.
    lexicon_df = broadcast(
        create_literal_df(candidates.sparkSession, zip(insults), "word string")
    )
    insult_counts = candidates.join(lexicon_df, "word").groupBy("digest").count()
    covered_docs = insult_counts.filter(col("count") >= learning.explained_by)
    n_words_by_label = dict(
        doc_sizes.join(covered_docs, "digest", "left_anti")
        .groupBy("toxic")
        .sum("size")
        .collect()
    )
    if not n_words_by_label.get(True) or not n_words_by_label.get(False):
        return {}
    votes = candidates.filter("is_vote").join(covered_docs, "digest", "left_anti")
    vote_counts = (
        votes.join(lexicon_df, "word", "left_anti")
        .groupBy("word", "strength", "n_clean")
        .count()
    )
    n_votes = col("count")
    n_clean = col("n_clean")

    def log_likelihood_term(observed: Column, toxic: bool) -> Column:
        expected = (n_votes + n_clean) * (
            n_words_by_label[toxic] / sum(n_words_by_label.values())
        )
        return zeroifnull(observed * log(observed / expected))

    log_likelihood_ratio = log_likelihood_term(n_votes, True) + log_likelihood_term(
        n_clean, False
    )
    significant = vote_counts.filter(
        (n_votes > greatest(n_clean, lit(1)))
        & (log_likelihood_ratio >= math.log1p(n_tested))
    )
    remaining_capacity = max(learning.max_words - len(insults), 0)
    accepted = significant.select("word", "strength").take(remaining_capacity + 1)
    if len(accepted) > remaining_capacity:
        raise ValueError(
            f"the labels teach more than max_words = {learning.max_words} words"
        )
    return dict(accepted)
