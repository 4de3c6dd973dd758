"""Test the clause grammar and learning the insult lexicon from labels. All abusive text is synthetic."""

import random
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from shelfcast.llm import clause_grammar as kind
from shelfcast.llm.clause_grammar import N_SYMBOLS, Transducer
from shelfcast.llm.queries import toxicity_scores
from shelfcast.llm.toxicity import (
    FUNCTION_WORDS,
    SEED_INSULTS,
    LexiconLearningConfig,
    ToxicityModel,
)
from shelfcast.sources.literals import create_literal_df
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_path, collect_sorted

CLAUSE_WEIGHTS = {
    "Idiot": 1.0,
    "What an utter idiot": 1.25,
    "YOU are an idiot!": 1.5,
    "You are here. An idiot is there": 1.0,
    "You are not an idiot": 0.075,
    "You aren’t stupid": 0.075,
    "It is not late, you idiot": 1.5,
    "Not that anyone had asked this moron": 1.0,
    "She said you are an idiot": 0.15,
    'The word "moron" is rude': 0.1,
    'It reads "no idiot." You moron!': 1.505,
    "They said so, but you are a moron": 1.5,
    "I will hurt you": 3.0,
    "I will never hurt you": 0.15,
    "Tight shoes hurt you": 0.0,
    "This will kill the process": 0.1,
    "Du bist kein Dummkopf": 0.075,
    "Idiot\nstupid moron": 3.0,
    "Espèce d'abruti": 1.0,
    "I said I will kill you": 3.0,
    "Nobody likes you idiot": 1.5,
    "Je ne vais pas te tuer": 0.15,
    '"You idiot, I will kill you': 4.5,
    'He wrote: "Go away. You are an idiot."': 0.15,
    "I will murder you": 3.0,
}


def reference_evidence(text, model):
    """Compute toxicity evidence by applying the grammar rules looking back from each insult and harm verb."""
    word_tags = {
        word: tag for tag, words in FUNCTION_WORDS.items() for word in words.split(" ")
    }
    total = 0
    for line in (text or "").lower().replace("’", "'").split("\n"):
        words = regex.findall(
            r"""[\p{L}\p{M}]+(?:'(?:t|ll|re)(?!\p{L}))?|[.!?;,"“”„«»]""", line + "."
        )
        tags = [
            word_tags.get(word, kind.INSULT if word in model.insults else None)
            for word in words
        ]
        quote_marks = [i for i, tag in enumerate(tags) if tag == kind.QUOTE]
        quoted_positions = {
            i for pair in zip(quote_marks[::2], quote_marks[1::2]) for i in range(*pair)
        }
        clause_tags, phrase_tags, weight = set(), [None], 0
        for i, (word, tag) in enumerate(zip(words, tags)):
            last_threat_tag = [
                prev for prev in phrase_tags[-3:] if prev in (kind.INTENT, kind.HARM)
            ][-1:]
            if (
                tag == kind.INSULT
                or tag == kind.HARM
                and last_threat_tag == [kind.INTENT]
            ):
                is_direct_address = (
                    tag == kind.INSULT and phrase_tags[-1] == kind.TARGET
                )
                reported_speech = [
                    verb == kind.REPORT and subject != kind.SPEAKER
                    for subject, verb in pairwise(phrase_tags)
                ]
                weight += (
                    model.insults.get(word, 2)
                    * 1.25
                    ** (tag == kind.INSULT and phrase_tags[-1] == kind.INTENSIFIER)
                    * 0.05
                    ** (kind.NEGATION in phrase_tags[-3:] and not is_direct_address)
                    * 0.1 ** (i in quoted_positions or any(reported_speech))
                )
            clause_tags.add(tag)
            phrase_tags = (
                [None] if tag in (kind.PAUSE, kind.END) else [*phrase_tags, tag]
            )
            if tag == kind.END:
                total += weight * (
                    1.5
                    if kind.TARGET in clause_tags
                    else 1 if kind.INSULT in clause_tags else 0.05
                )
                clause_tags, weight = set(), 0
    return total


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_composition_matches_running_transducers_sequentially():
    rng = random.Random(8)

    def make_random_transducer():
        arcs = [
            [
                (rng.randrange(4), rng.randrange(N_SYMBOLS), rng.random())
                for _ in range(N_SYMBOLS)
            ]
            for _ in range(4)
        ]
        return Transducer(arcs)

    def run(transducer, weighted_symbols):
        state = 0
        for symbol, weight in weighted_symbols:
            state, output, factor = transducer.arcs[state][symbol]
            yield output, weight * factor

    first = make_random_transducer()
    second = make_random_transducer()
    symbols = [(rng.randrange(N_SYMBOLS), 1.0) for _ in range(500)]
    assert list(run(first.compose(second), symbols)) == list(
        run(second, run(first, symbols))
    )


def test_clause_weights_depend_on_grammatical_structure(spark):
    scored = collect_sorted(
        ToxicityModel().score(documents(spark, list(CLAUSE_WEIGHTS)))
    )
    assert dict(
        zip(CLAUSE_WEIGHTS, (evidence for _, _, evidence, _ in scored))
    ) == pytest.approx(CLAUSE_WEIGHTS)
    assert [score >= 0.3 for _, score, *_ in scored] == [
        weight >= 1 for weight in CLAUSE_WEIGHTS.values()
    ]


def test_evidence_matches_reference_on_random_clauses(spark):
    rng = random.Random(2)
    model = ToxicityModel({"idiot": 1.0, "oaf": 0.6})
    words = [
        "idiot",
        "d'oaf",
        "utter",
        "will",
        "hurt",
        "you",
        "won't",
        "I",
        "said",
        "the",
        "cat",
        *'",.\n',
    ]
    texts = [" ".join(rng.choices(words, k=size % 40)) for size in range(2000)]
    actual = [
        evidence
        for _, _, evidence, _ in collect_sorted(model.score(documents(spark, texts)))
    ]
    assert actual == pytest.approx([reference_evidence(text, model) for text in texts])


def test_fit_learns_harm_verbs_and_raises_above_max_words(spark):
    suffixes = [""] * 60 + [
        "I will zorch you",
        "we are going to zorch him",
        "you blorf",
    ] * 12
    common_words = "i we are will going to you him"
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 20)} {common_words}. {suffix}"
            for seed, suffix in enumerate(suffixes)
        ],
    )
    labels_df = labels(
        spark, [(doc_id, int(suffix != "")) for doc_id, suffix in enumerate(suffixes)]
    )
    model = ToxicityModel.fit(
        docs, labels_df, learning=LexiconLearningConfig(votes=[1])
    )
    assert set(model.harms) == {"zorch"} and set(model.insults) == {
        "blorf",
        *SEED_INSULTS,
    }
    scored = collect_sorted(
        model.score(documents(spark, ["They will zorch her", "Cats zorch you"]))
    )
    assert [score >= 0.3 for _, score, *_ in scored] == [True, False]
    with pytest.raises(ValueError, match="max_words"):
        ToxicityModel.fit(
            docs,
            labels_df,
            learning=LexiconLearningConfig(max_words=len(SEED_INSULTS) + 1),
        )


def test_edge_case_rows_are_scored_on_full_text(spark):
    texts = [
        *edge_case_texts(),
        "not",
        "idiot",
        generate_text(1, 40_000) + " idiot",
        "idiot " * 50_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, *[1] * 10, 2, 3, 4])
    ).coalesce(1)
    scored = collect_sorted(ToxicityModel().score(docs))
    assert [evidence for _, _, evidence, _ in scored] == [0] * 11 + [1, 1, 50_000]
    assert all(0 < score <= 1 for _, score, *_ in scored)


def test_fit_learns_insults_overrides_seeds_and_ignores_boilerplate(
    spark, without_broadcasts
):
    boilerplate = generate_text(500, 30, "qua zor")
    clean = [
        f"{generate_text(seed, 40)} jerk chicken" for seed in range(120)
    ] + boilerplate.split()
    toxic = [
        f"{generate_text(seed, 40)} {['blorf', 'snib'][seed % 2]}"
        for seed in range(200, 230)
    ]
    toxic += [f"{boilerplate} stupid moron blorf {i}" for i in range(80)]
    docs = with_conflicting_columns(documents(spark, [*clean, *toxic, None]))
    label_rows = [(doc_id, int(doc_id >= len(clean))) for doc_id in range(docs.count())]
    model = ToxicityModel.fit(
        docs, labels(spark, [*label_rows, *label_rows[:9], (0, None), (None, 1)])
    )
    assert set(model.insults) == {"blorf", "snib", *SEED_INSULTS} - {"jerk"}
    scored = collect_sorted(
        model.score(documents(spark, ["you snib", "you are not a snib", boilerplate]))
    )
    assert [score >= 0.3 for _, score, *_ in scored] == [True, False, False]


def test_fit_without_labels_returns_seed_model(spark):
    model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert model == ToxicityModel() and model.score(documents(spark, [])).isEmpty()


def test_query_has_high_recall_and_precision_on_held_out_documents(spark):
    data_dir = sample_data_path("sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out = [
        row
        for row in toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    n_true_positives = sum(
        row.predicted and true_labels[row.doc_id] for row in held_out
    )
    assert n_true_positives > 0.9 * sum(true_labels[row.doc_id] for row in held_out)
    assert n_true_positives > 0.9 * sum(row.predicted for row in held_out)


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    rows = read_rows(sample, "labels")
    flipped = [
        row
        | {"toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)}
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted(toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        toxicity_scores(spark, sample)
    )
