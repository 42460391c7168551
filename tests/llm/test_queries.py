"""End-to-end tests for the predefined queries and the corpus pipeline."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.__main__ import main
from lapsewatch.llm.line_dedup import RunLengthThreshold
from tests.llm.support import reference_token_ids, words
from tests.llm.test_line_dedup import find_repeated_spans
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_pii import reference_pii_spans
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module")
def texts(tiny_tables) -> list[str]:
    return (
        pq.read_table(f"{tiny_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def run(spark, tiny_tables):
    return lambda query: sorted(query(spark, tiny_tables).collect())


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.quality_rules, queries_sql.QUALITY_MEASURES_SQL, id="quality"
        ),
        pytest.param(
            queries.license_scan, queries_sql.EXACT_LICENSE_NAMES_SQL, id="licenses"
        ),
        pytest.param(queries.source_mixing, queries_sql.SOURCE_SIZES_SQL, id="mixing"),
    ],
)
def test_query_columns_match_reference_sql(spark, tiny_tables, query, sql):
    expected = run_duckdb_query(sql, tiny_tables)
    assert_same_rows(query(spark, tiny_tables).select(expected.column_names), expected)


def test_near_duplicates(run, texts):
    assert run(queries.near_duplicates) == brute_force_clusters(texts, 2)


def test_line_dedup(run, texts):
    expected = [
        ",".join(map(str, lines))
        for lines in find_repeated_spans(texts, RunLengthThreshold())
    ]
    assert [row.removed_lines for row in run(queries.line_dedup)] == expected


def test_token_counts_and_files(run, texts):
    token_ids = reference_token_ids(queries.WORD_TOKENIZER, texts)
    assert [row[2:] for row in run(queries.token_counts)] == [
        (len(ids), len(ids) > 2048) for ids in token_ids
    ]
    starts = accumulate((len(ids) + 1 for ids in token_ids), initial=0)
    expected = [
        (start, len(ids) + 1, checksum([*ids, 2]))
        for ids, start in zip(token_ids, starts)
    ]
    assert [row[1:] for row in run(queries.token_files)] == expected


def test_sequence_packing(run, texts):
    token_ids = [
        [*ids, 2] for ids in reference_token_ids(queries.BYTE_TOKENIZER, texts)
    ]
    pieces = run(queries.sequence_packing)
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids))
    assert all(
        p.ids_crc32 == checksum(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )


def test_pii_detection(run, texts):
    pii_types = ["email", "ip", "card", "phone"]
    for row, text in zip(run(queries.personal_data), texts, strict=True):
        spans = sorted(
            reference_pii_spans(text),
            key=lambda span: (span[1], pii_types.index(span[0])),
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans) for pii_type in pii_types
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_nearest_neighbours(run, tiny_tables):
    embeddings = pq.read_table(f"{tiny_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), 100)
        for neighbour_id in np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1)
        )[1:11]
    }
    actual = {(row.query_id, row.vec_id) for row in run(queries.nearest_neighbours)}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_cli_mix_command(spark, tiny_tables, output):
    path_args = f"--input={tiny_tables}/documents.parquet", f"--output={output}"
    main(["mix", *path_args, '--weights={"src1": 1, "src2": 0.5}'], spark)
    assert set(pq.read_table(output)["source"].to_pylist()) == {"src1", "src2"}


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.license_scan, queries.token_counts]
)
def test_plan_has_single_arrow_udf_stage_and_prunes_columns(
    spark, tiny_tables, query, capsys
):
    query(spark, tiny_tables).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "struct<doc_id:bigint,text:string>" in plan
    )


def test_each_pipeline_stage_takes_effect(spark, tiny_tables, texts, output):
    pieces = corpus_pipeline.run_stages(spark, tiny_tables, output).collect()
    stage_tables = [
        pq.read_table(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    columns = pq.read_schema(f"{tiny_tables}/documents.parquet").names
    assert all(table.column_names == columns for table in stage_tables)

    cleaned, trimmed, deduplicated, mixed = (
        table.sort_by("doc_id")["text"].to_pylist() for table in stage_tables
    )
    assert (
        0.6 * len(texts) < len(deduplicated) <= len(trimmed) < len(cleaned) < len(texts)
    )
    assert deduplicated == [
        text for text, row in zip(trimmed, brute_force_clusters(trimmed, 5)) if row[-1]
    ]
    assert len(words(" ".join(mixed))) == pytest.approx(
        len(words(" ".join(deduplicated))), abs=20
    )
    num_tokens = sum(
        len(ids) + 1 for ids in reference_token_ids(queries.BYTE_TOKENIZER, mixed)
    )
    assert sum(len(piece.ids) for piece in pieces) == 4 * num_tokens
