"""Test the corpus pipeline on synthetic data, and the operators' task serialization guarantees."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.__main__ import main
from shelfcast.llm.preferences import union_sides, format_preferences
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_token_shards import decode_shards
from tests.support import assert_same_rows


@pytest.fixture
def shipped(monkeypatch):
    """Capture the pickled Python code sent to executors during a test."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_record(serializer, command):
        payloads.append(original_dumps(serializer, command))
        return payloads[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_record)
    return payloads


def write_corpus(spark, folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_literal_df(
        spark, enumerate(items), "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_produces_expected_output_on_synthetic_data(spark, tmp_path):
    clean = [generate_text(seed, 300) for seed in range(40)]
    question = generate_text(77, 25)
    injected = [
        clean[3],
        clean[4].upper(),
        f"{generate_text(50, 60)} {question}",
        "spam " * 80,
        *edge_case_texts(),
    ]
    ids = [*range(40), 3, *range(41, 53), None]
    sources = ["a", "b", None] * 18
    docs = with_conflicting_columns(
        documents(spark, clean + injected, ids, source=sources)
    )
    data_path = write_corpus(spark, tmp_path, docs, [question])
    stage_outputs = []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_path))
        assert docs.dtypes == expected_dtypes
        stage_outputs.append(docs.collect())

    filtered, deduped, decontaminated, mixed = stage_outputs
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(40), 3, 41, 42, None]
    )
    assert Counter(row.doc_id for row in deduped) == Counter([*range(40), 42, None])
    assert Counter(row.doc_id for row in decontaminated) == Counter([*range(40), None])
    sampled_counts = Counter(row.source for row in mixed for _ in words_of(row.text))
    n_words_b = sum(
        len(words_of(row.text)) for row in decontaminated if row.source == "b"
    )
    assert sampled_counts == {
        "a": (42_000 - 3 * n_words_b) / 4,
        "b": 3 * n_words_b,
        None: (42_000 - 3 * n_words_b) * 3 / 4,
    }
    assert all(row.n_chars == len(row.text) for row in mixed)

    index = corpus_pipeline.run(spark, data_path, str(tmp_path / "out")).collect()
    decoded_texts = decode_shards(
        tmp_path / "out" / "training_shards", index, Tokenizer.load(spark)
    )
    assert Counter(decoded_texts) == Counter(row.text for row in mixed)


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    texts = [*edge_case_texts(), "one"]
    ids = [None, *range(1, 10), 3]
    docs = materialize(
        with_conflicting_columns(documents(spark, texts, ids).drop("n_chars"))
    )
    data_path = write_corpus(spark, tmp_path, docs, ["FAR", None])
    stages = dict(corpus_pipeline.STAGES)
    expected_texts = {
        "near_dedup": ["", *texts[3:10]],
        "decontamination": [
            text for text in texts if not (text or "").endswith(" far")
        ],
        "source_mixing": texts[3:],
    }
    for name, expected in expected_texts.items():
        result_df = stages[name](spark, docs, data_path)
        assert result_df.dtypes == docs.dtypes and Counter(
            row.text for row in result_df.collect()
        ) == Counter(expected)
    index = stages["token_shards"](spark, docs, data_path, str(tmp_path)).collect()
    decoded_texts = decode_shards(
        tmp_path / "training_shards", index, Tokenizer.load(spark)
    )
    assert Counter(decoded_texts) == Counter(text or "" for text in texts)


def test_empty_corpus_returns_empty_index(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, []), [])
    ).isEmpty()


def test_cli_writes_query_result(spark, sample, tmp_path):
    main(["url_verdicts", "--data", sample, "--output", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/url_verdicts/result"),
        queries.url_verdicts(spark, sample),
    )


def test_formatting_mixing_and_pii_report_send_no_python_to_executors(
    spark, sample, shipped
):
    conversations = queries.read_corpus_table(spark, sample, "conversations")
    format_preferences(union_sides(conversations, conversations)).collect()
    corpus_pipeline.mix_sources(
        spark, queries.read_corpus_table(spark, sample, "documents"), sample
    ).collect()
    queries.personal_data_report(spark, sample).collect()
    assert not shipped


def test_task_code_deserializes_without_package_installed(spark, sample, shipped):
    for query in (
        queries.near_copy_groups,
        queries.toxicity_scores,
        queries.language_predictions,
        queries.repetition_quality,
        queries.url_verdicts,
        queries.contamination_report,
        queries.training_shards,
        queries.phrase_collocations,
        queries.exact_copy_groups,
    ):
        query(spark, sample)
    script_lines = [
        "import pickle, sys, pyspark.core.broadcast",
        "pyspark.core.broadcast._from_id = str",
        "sys.modules['shelfcast'] = None",
        *["pickle.load(sys.stdin.buffer)"] * len(shipped),
    ]
    assert len(shipped) > 10
    subprocess.run(
        [sys.executable, "-c", "\n".join(script_lines)],
        input=b"".join(shipped),
        check=True,
    )
