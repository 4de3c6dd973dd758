"""PII detection by bootstrapped contextual extraction, using only DataFrame operations.

Seeds are emails, IP addresses, card numbers and phone numbers that pass format validation, API keys
in a published format, and values explicitly labeled in the text, as in ``password=...``.
Each mention's context words and value shape are its patterns, and patterns and values form a bipartite
graph. A pattern's confidence is the smoothed mean over the distinct values it co-occurs with, and a value's
confidence is the maximum over its patterns. Iterating both steps to convergence propagates confidence from
the seeds to identifiers with no known format. Stop words such as "and" co-occur with everything, so a context
pattern is used only if it co-occurs with significantly more values than its word frequencies predict.

The corpus is scanned twice, for mentions and for word frequencies. Detection does not shuffle document text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    format_string,
    get,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.texts import bind_once, or_empty, replace_spans, running_sums
from shelfcast.operators.joins import HotKeys, balanced_join
from shelfcast.operators.sizing import is_small
from shelfcast.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

# Keywords that label a secret or a personal ID number, in English, German, French and Spanish.
SEED_LABELS = tuple(
    "password passwd pwd passphrase secret token apikey passport ssn iban "
    "passwort kennwort reisepass passe passeport contraseña pasaporte".split()
)

# Published API key formats, lowercased: AWS, GitHub, Slack and Stripe.
API_KEY_PATTERNS = (
    "a[ks]ia[a-z0-9]{16}",
    "gh[opsu]_[a-z0-9]{36}",
    "xox[abp]-[a-z0-9-]{20,}",
    "[rs]k_live_[a-z0-9]{24,}",
)

# Confidence scores are integer thousandths, so their sums do not depend on row order.
_MAX_CONFIDENCE = 1000
_WORD, _WORD_OR_STOP = r"\p{L}+", r"\p{L}+|[.!?]"
_CONTEXT_WORDS_PATTERN = r"\A(?:[^\p{L}.!?\n]*+(?:\p{L}++|[.!?])){0,2}"
_SHAPE_MARKER = "<"
_ASSIGNMENT_PATTERN = r"""(?<!\p{L})(\p{L}++)["']?\h*+[=:]\h*+["']?\z"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and seed rules for bootstrapping.

    A pattern is trusted if it reaches ``min_confidence`` and co-occurs with at least ``min_support``
    distinct known values. A value is a seed if ``=`` or ``:`` assigns it to one of ``seed_labels``, or if
    its lowercase form fully matches one of ``key_formats``. If ``iterations`` is None, bootstrapping
    runs until the confidence scores converge.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    iterations: int | None = None
    seed_labels: Sequence[str] = SEED_LABELS
    key_formats: Sequence[str] = API_KEY_PATTERNS


@dataclass(frozen=True)
class _PiiFormat:
    """A regex ``pattern`` whose leftmost matches are validated by ``check``.

    Every match contains one of the ``marks`` substrings, which serve as a prefilter. The extracted
    value is the match without the prefix matched by ``lead``.
    """

    pattern: str
    marks: Sequence[str]
    check: Callable[[Column], Column]
    lead: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_extract_digits(value)).between(16, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_candidate_identifier(value: Column) -> Column:
    is_id_like = value.contains("@") | (length(_extract_digits(value)) >= 3)
    return length(value) >= when(is_id_like, 6).otherwise(12)


# These regexes use lookbehinds and possessive quantifiers. They match the same text as their naive
# equivalents, but in linear time and without recursion, even on very long runs of letters or digits.
_DIGIT = "0123456789"
_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_PII_FORMATS = {
    "email": _PiiFormat(
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "@",
        isnotnull,
    ),
    "ip": _PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGIT, _is_ipv4_address
    ),
    "card": _PiiFormat(r"[0-9](?:[\x20-]?[0-9])++", _DIGIT, _is_card_number),
    "phone": _PiiFormat(r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
    # Any token containing a digit or an @ is a candidate identifier, including trailing digit groups.
    # AWS keys are matched by prefix because they can consist entirely of letters.
    DISCOVERED_KIND: _PiiFormat(
        r"(?<![\w@./+-])(?=[A-Za-z_./+-]*+[0-9@]|A[KS]IA)\+?[\w@]++"
        r"(?:[./+-][\w@]++|(?<!\w{12})\x20[0-9]++(?![\w@]))*+",
        [*_DIGIT, "@", "AKIA", "ASIA"],
        _is_candidate_identifier,
    ),
}
PII_KINDS = list(_PII_FORMATS)

# The right-hand side of an assignment is also a candidate identifier, regardless of format: the whole token up
# to a quote, excluding trailing punctuation. Whether it is PII depends on the label it is assigned to.
_SIGN = r"""[=:](?<![0-9].)(?!//)\h*+["']?+"""
_CLOSERS = r".,;:!?)\]}"
_ASSIGNED_VALUE_FORMAT = _PiiFormat(
    rf"""{_SIGN}(?:[{_CLOSERS}]*+[^\s"'{_CLOSERS}]++)++""",
    "=:",
    lambda value: length(value) >= 6,
    _SIGN,
)


@dataclass(frozen=True)
class PiiFindings:
    """PII detection results for ``docs``, which must have ``doc_id`` and ``text`` columns.

    Null text is treated as empty, and text is never truncated. Duplicate rows each get a result, but a
    value counts only once per pattern regardless of how often it occurs. Other columns are ignored.
    A trusted value is reported wherever it appears as a standalone token, regardless of context. Nothing
    is discovered without seeds, and empty input produces empty output.
    """

    docs: DataFrame
    documents: DataFrame
    mentions: DataFrame
    patterns: DataFrame
    values: DataFrame

    @classmethod
    def find(
        cls,
        docs_df: DataFrame,
        config: BootstrapConfig = BootstrapConfig(),
        seeds_df: DataFrame | None = None,
    ) -> PiiFindings:
        """Extract mentions and run bootstrapping. ``seeds_df`` may add known identifiers in a ``value`` column.

        The result holds the trusted ``patterns`` (such as ``call me _``) and ``values``, each with its
        ``confidence`` in thousandths.
        """
        text = or_empty("text")
        formats = [
            *enumerate(_PII_FORMATS.values()),
            (PII_KINDS.index(DISCOVERED_KIND), _ASSIGNED_VALUE_FORMAT),
        ]
        candidates = concat(
            *(
                _extract_mentions(text, kind_index, pii_format)
                for kind_index, pii_format in formats
            )
        )
        extracted_df = materialize(
            docs_df.select(
                _document_key(),
                monotonically_increasing_id().alias("row"),
                candidates.alias("found"),
            )
        )
        mentions_df = materialize(
            _drop_overlapping_candidates(extracted_df.select("row", inline("found")))
        )
        all_seeds_df = mentions_df.filter(_is_seed(config)).select("value")
        all_seeds_df = (
            all_seeds_df
            if seeds_df is None
            else all_seeds_df.union(seeds_df.select(lower("value")))
        )
        edges_df = materialize(
            mentions_df.select("value", explode("patterns").alias("pattern")).distinct()
        )
        significant_df = materialize(
            _find_significant_patterns(edges_df, docs_df, config.min_support)
        )
        edges_df = materialize(
            balanced_join(edges_df, significant_df, ["pattern"], "left_semi")
        )
        return cls(
            docs_df,
            extracted_df,
            mentions_df,
            *_bootstrap(edges_df, all_seeds_df, config),
        )

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) for each input row.

        Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind (email, ip, card, phone,
        identifier) and then by start. The first four kinds may overlap each other; an identifier never
        overlaps them and is never nested in another identifier.
        """
        spans_df = self.documents.join(self._spans_by_row(), "row", "left")
        return spans_df.select(
            "identity.doc_id", coalesce("spans", array()).alias("spans")
        )

    def redacted(self) -> DataFrame:
        """Return all rows of ``docs`` with each span in ``text`` replaced by a placeholder such as ``<email>``.

        Overlapping spans are merged and use the first span's placeholder. Null text stays null, and all
        other columns are unchanged.
        """
        sorted_spans = array_sort(
            "spans", lambda left, right: left.start - right.start
        ).alias("spans")
        spans_df = self.documents.join(self._spans_by_row(), "row").select(
            "identity", sorted_spans
        )
        keyed_df = self.docs.select(_document_key(), struct("*").alias("row"))
        joined_df = balanced_join(
            keyed_df, materialize(spans_df.distinct()), ["identity"], "left"
        )
        redacted_text = replace_spans(
            joined_df.row.text,
            joined_df.spans,
            lambda span: format_string("<%s>", span.kind),
        )
        return joined_df.select(
            col("row").withField("text", redacted_text).alias("row")
        ).select("row.*")

    def _spans_by_row(self) -> DataFrame:
        mentions_df = self.mentions.drop("patterns")
        pii_df = HotKeys.of(mentions_df, ["value"]).join(
            mentions_df, self.values, "left_semi"
        )
        outermost_first = Window.partitionBy("row", "kind").orderBy(
            "start", desc("end")
        )
        prev_max_end = F.max("end").over(
            outermost_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        pii_df = pii_df.withColumn("reached", zeroifnull(prev_max_end)).filter(
            "end > reached"
        )
        sorted_spans = sort_array(collect_list(struct("kind", "start", "end")))
        labeled_spans = transform(
            sorted_spans,
            lambda span: span.withField("kind", get(lit(PII_KINDS), span.kind)),
        )
        return pii_df.groupBy("row").agg(labeled_spans.alias("spans"))


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("digest")).alias("identity")


def _extract_mentions(text: Column, kind_index: int, pii_format: _PiiFormat) -> Column:
    """Return one format's matches as structs of ``kind``, ``start``, ``end``, lowercased ``value`` and ``patterns``."""

    def build_mentions(matches: Column, gaps: Column) -> Column:
        def build_mention(end: Column, index: Column) -> Column:
            prefix = regexp_extract(matches[index], rf"\A{pii_format.lead}", 0)
            value = substr(matches[index], length(prefix) + 1)
            shape = (
                _shape(value) if PII_KINDS[kind_index] == DISCOVERED_KIND else lit(None)
            )
            mention = struct(
                lit(kind_index).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                lower(value).alias("value"),
                _extract_context_patterns(
                    concat(gaps[index], prefix), shape, gaps[index + 1]
                ).alias("patterns"),
            )
            return when(pii_format.check(value), mention)

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return array_compact(transform(running_sums(segment_lengths), build_mention))

    def build_mentions_or_empty(matches: Column) -> Column:
        mentions = bind_once(build_mentions, matches, split(text, pii_format.pattern))
        return when(size(matches) > 0, mentions).otherwise(array())

    has_marker = exists(
        lit(list(pii_format.marks)), lambda marker: text.contains(marker)
    )
    return bind_once(
        build_mentions_or_empty,
        when(has_marker, regexp_extract_all(text, lit(pii_format.pattern), 0)),
    )


def _shape(value: Column) -> Column:
    """Encode a value's length and character classes, as in ``<40 9a>``; null unless it has both letters and digits."""
    char_classes = translate(
        value, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
    )
    distinct_classes = array_join(
        sort_array(array_distinct(regexp_extract_all(char_classes, lit("."), 0))), ""
    )
    shape = format_string(f"{_SHAPE_MARKER}%d %s>", length(value), distinct_classes)
    return when(value.rlike("[0-9]") & value.rlike("[A-Za-z]"), shape)


def _extract_context_patterns(before: Column, shape: Column, after: Column) -> Column:
    """Return a mention's shape and the unigram and bigram on either side of it, with ``_`` for the mention.

    Context is limited to the same line. Sentence-ending punctuation counts as a token, so ``tel . _`` is a
    distinct pattern. A mention assigned to a label gets an extra pattern, such as ``password = _``.
    """

    def build_patterns(before: Column, after: Column) -> Column:
        left_tokens = reverse(_words(before, _WORD_OR_STOP))
        right_tokens = _words(after, _WORD_OR_STOP)
        label = nullif(regexp_extract(lower(before), _ASSIGNMENT_PATTERN, 1), lit(""))
        left_unigram = concat(get(left_tokens, 0), lit(" _"))
        right_unigram = concat(lit("_ "), get(right_tokens, 0))
        left_bigram = concat(get(left_tokens, 1), lit(" "), left_unigram)
        right_bigram = concat(right_unigram, lit(" "), get(right_tokens, 1))
        assignment = concat(label, lit(" = _"))
        return array_compact(
            array(
                left_unigram,
                left_bigram,
                right_unigram,
                right_bigram,
                assignment,
                shape,
            )
        )

    reversed_left, right = (
        regexp_extract(side, _CONTEXT_WORDS_PATTERN, 0)
        for side in (reverse(before), after)
    )
    return bind_once(build_patterns, reverse(reversed_left), right)


def _words(text: Column | str, token_pattern: str = _WORD) -> Column:
    return regexp_extract_all(lower(text), lit(token_pattern), 0)


def _is_seed(config: BootstrapConfig) -> Column:
    is_validated = col("kind") < PII_KINDS.index(DISCOVERED_KIND)
    is_api_key = col("value").rlike(f"^(?:{'|'.join(config.key_formats)})$")
    seed_patterns = [f"{label.lower()} = _" for label in config.seed_labels]
    return (
        is_validated
        | is_api_key
        | exists("patterns", lambda pattern: pattern.isin(seed_patterns))
    )


def _drop_overlapping_candidates(mentions_df: DataFrame) -> DataFrame:
    """Drop candidate identifiers that overlap a validated match, since they are only fragments of it."""
    is_validated = col("kind") < PII_KINDS.index(DISCOVERED_KIND)
    asc_window = Window.partitionBy("row").orderBy("start")
    desc_window = Window.partitionBy("row").orderBy(desc("start"))
    overlaps_previous = F.max(when(is_validated, col("end"))).over(asc_window) > col(
        "start"
    )
    overlaps_next = F.min(when(is_validated, col("start"))).over(desc_window) < col(
        "end"
    )
    flagged_df = mentions_df.withColumn(
        "overlaps", coalesce(overlaps_previous | overlaps_next, lit(False))
    )
    return flagged_df.filter(is_validated | ~col("overlaps")).drop("overlaps")


def _find_significant_patterns(
    edges_df: DataFrame, docs_df: DataFrame, min_support: int
) -> DataFrame:
    """Return each ``pattern`` that co-occurs with significantly more values than expected by chance.

    A pattern occurs at most as often as its rarest word, which bounds its expected count. The Poisson
    likelihood ratio against that bound must exceed the number of patterns tested. Shape patterns contain
    no words, so they skip this test and only need ``min_support``.
    """
    pattern_counts_df = materialize(
        edges_df.groupBy("pattern").agg(F.count("*").alias("n_values"))
    )
    supported_df = pattern_counts_df.filter(col("n_values") >= min_support)
    is_shape = col("pattern").startswith(_SHAPE_MARKER)
    pattern_words_df = materialize(
        supported_df.filter(~is_shape).withColumn("word", explode(_words("pattern")))
    )
    word_counts_df = materialize(_count_word_frequencies(docs_df, pattern_words_df))
    n_words = word_counts_df.agg(F.sum("count")).first()[0] or 1
    expected_count = F.min("count") * (
        edges_df.select("value").distinct().count() / n_words
    )
    by_pattern = balanced_join(pattern_words_df, word_counts_df, ["word"]).groupBy(
        "pattern", "n_values"
    )
    observed = col("n_values")
    expected = col("expected")
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    is_significant = (observed > expected) & (
        log_likelihood_ratio >= math.log1p(pattern_counts_df.count())
    )
    significant_df = (
        by_pattern.agg(expected_count.alias("expected"))
        .filter(is_significant)
        .select("pattern")
    )
    return significant_df.union(supported_df.filter(is_shape).select("pattern"))


def _count_word_frequencies(docs_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return the corpus ``count`` of each ``word``. Out-of-vocabulary words may be grouped under null."""
    tokens_df = docs_df.select(explode(_words("text")).alias("used"))
    if not is_small(vocabulary_df):
        return tokens_df.groupBy(col("used").alias("word")).count()
    lookup_df = broadcast(vocabulary_df.select("word").distinct())
    return (
        tokens_df.join(lookup_df, col("used") == col("word"), "left")
        .groupBy("word")
        .count()
    )


def _bootstrap(
    edges_df: DataFrame, seeds_df: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Propagate confidence and return the trusted patterns and values. Scores only rise and are bounded, so they converge."""
    hot_values = HotKeys.of(edges_df, ["value"])
    hot_patterns = HotKeys.of(edges_df, ["pattern"])
    values_df = materialize(
        seeds_df.distinct().withColumn("confidence", lit(_MAX_CONFIDENCE))
    )
    patterns_df = values_df.toDF("pattern", "confidence").filter(lit(False))
    total = _MAX_CONFIDENCE * values_df.count()
    for _ in islice(count(), config.iterations):
        # Smooth with one zero-confidence pseudocount so that a few chance matches cannot give full confidence.
        confidence = floor(F.sum("confidence") / (F.count("*") + 1)).cast("int")
        scored = hot_values.join(edges_df, values_df, "left").groupBy("pattern")
        scored = scored.agg(
            confidence.alias("confidence"), F.count("confidence").alias("support")
        )
        is_trusted = col("confidence") >= round(config.min_confidence * _MAX_CONFIDENCE)
        patterns_df = materialize(
            scored.filter(is_trusted & (col("support") >= config.min_support)).drop(
                "support"
            )
        )
        propagated_df = hot_patterns.join(edges_df, patterns_df).select(
            "value", "confidence"
        )
        values_df = materialize(
            values_df.union(propagated_df)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        prev_total = total
        total = values_df.agg(F.sum("confidence")).first()[0] or 0
        if total == prev_total:
            break
    return patterns_df, values_df
