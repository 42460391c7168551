"""Tests for resuming an interrupted pipeline, using stub stages that append a run ID to each text."""

from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from tests.llm.support import corpus


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    corpus(spark, ["text"]).write.parquet(str(tmp_path / "documents.parquet"))

    def run_stages(run_id: str, stage_names: str, earlier: str = "") -> list[str]:
        def append_run_id(spark, docs, data_dir):
            return docs.withColumn("text", concat("text", lit(f" {run_id}")))

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, append_run_id) for name in stage_names.split()],
        )
        earlier_outputs = [str(tmp_path / earlier_id) for earlier_id in earlier.split()]
        docs = corpus_pipeline.run_stages(
            spark, str(tmp_path), str(tmp_path / run_id), earlier_outputs
        )
        return [row.text for row in docs.collect()]

    return run_stages


def test_resumes_after_last_completed_stage(run):
    assert run("a", "clean", earlier="absent") == ["text a"]
    assert run("b", "clean mix", earlier="a") == ["text a b"]
    assert run("c", "clean mix pack", earlier="b a") == ["text a b c"]
    assert run("d", "clean mix pack", earlier="c") == ["text a b c"]


def test_reruns_incomplete_stage_without_modifying_partial_output(run, tmp_path):
    run("a", "clean")
    # Simulate a truncated file left by an interrupted write.
    partial_file = Path(tmp_path, "a", "mix", "part-00000.parquet")
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")
    assert run("b", "clean mix", earlier="a") == ["text a b"]
    assert partial_file.read_bytes() == b"PAR1"
