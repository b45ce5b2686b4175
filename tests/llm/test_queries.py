"""Test the built-in queries and the pipeline on the sample corpus."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from emberlake.llm import queries, recipe
from emberlake.runtime.scratch import materialize
from tests.building import collect_as_map, records, write_parquet
from tests.comparing import assert_same_table, connect_duckdb, run_sql
from tests.llm.test_exact_dedup import brute_force_dedup as brute_force_copies
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    make_conflicting_columns,
    replace_words,
    prose,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{recipe.TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def texts(sample_dataset) -> list[tuple[int, str]]:
    return run_sql(sample_dataset, "SELECT doc_id, text FROM documents ORDER BY doc_id")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.quality_verdicts, queries.WORD_COUNTS_SQL),
        (queries.url_verdicts, queries.URL_RULES_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_duplicates", "quality_verdicts", "url_verdicts", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dataset, query, statement):
    with connect_duckdb(sample_dataset) as connection:
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, sample_dataset).select(expected.column_names).toArrow(), expected
    )


def test_token_digests_match_sentencepiece(spark, sample_dataset, texts, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), library.decode(ids))
        )

    actual = collect_as_map(
        queries.token_digests(spark, sample_dataset),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {doc_id: compute_digests(text) for doc_id, text in texts}


def test_near_duplicate_classes_match_brute_force(spark, sample_dataset, texts):
    actual = queries.near_duplicate_classes(spark, sample_dataset).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(texts)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, sample_dataset, texts, query, label
):
    predictions = collect_as_map(
        query(spark, sample_dataset), "doc_id", "held_out", "predicted"
    )
    assert len(predictions) == len(texts)
    labels = run_sql(sample_dataset, f"SELECT doc_id, {label} FROM labels")
    confusion_matrix = Counter(
        (y_true, predictions[doc_id][1])
        for doc_id, y_true in labels
        if predictions[doc_id][0]
    )
    assert all(
        confusion_matrix[y_true, y_true] > 3 * confusion_matrix[y_true, 1 - y_true]
        for y_true in (0, 1)
    )


def test_mixture_matches_target_language_shares(spark, sample_dataset):
    mixture_pdf = queries.source_mixture(spark, sample_dataset).toPandas()
    budget = recipe.MIX_BUDGET_SHARE * mixture_pdf.n_tokens.sum()
    shares = (mixture_pdf.n_tokens * mixture_pdf.probability).groupby(
        mixture_pdf.lang
    ).sum() / budget
    assert shares.to_dict() == pytest.approx(recipe.MIX_TARGETS["lang"].weights)


def test_each_stage_processes_previous_stage_output(spark, sample_dataset, library):
    docs = queries.read_corpus_table(spark, sample_dataset, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == list(DOCUMENTS_SCHEMA.items())
        docs = materialize(stage(spark, docs, sample_dataset), name)
        outputs.append(
            sorted(
                collect_as_map(
                    docs, "doc_id", "text" if "text" in docs.columns else "ids"
                ).items()
            )
        )
    filtered, exact_deduped, near_deduped, mixed, encoded = outputs
    join_sql = f"labels JOIN ({queries.WORD_COUNTS_SQL}) USING (doc_id)"
    clean_ids_sql = (
        f"SELECT doc_id FROM {join_sql} WHERE quality = 1 AND NOT base_failed"
    )
    assert {doc_id for (doc_id,) in run_sql(sample_dataset, clean_ids_sql)} <= dict(
        filtered
    ).keys()
    assert dict(exact_deduped).keys() == {
        row[0] for row in brute_force_copies(filtered) if row[3]
    }
    assert dict(near_deduped).keys() == {
        row[0] for row in brute_force_clusters(exact_deduped) if row[4]
    }
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered)
    assert encoded == [
        (doc_id, library.encode(text, add_eos=True)) for doc_id, text in mixed
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path, monkeypatch):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, replace_words(long_text, 9, 1)),
        (None, prose(2)),
        *[(6, prose(3))] * 2,
    ]
    extra_columns = make_conflicting_columns(
        "kept", "topic", "n_tokens", "document", "ids", "probability"
    )
    schema = {**DOCUMENTS_SCHEMA, **dict.fromkeys(extra_columns, "string")}
    write_parquet(
        tmp_path / "documents.parquet",
        schema,
        ({"doc_id": n, "text": text, **extra_columns} for n, text in rows),
    )
    monkeypatch.setattr(recipe, "MIX_BUDGET_SHARE", 1)
    assert collect_as_map(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "n_tokens"
    ).keys() == {3, 6, None}


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
