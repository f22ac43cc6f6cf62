import runpy
import sys


def test_cli_runs_corpus_query(spark, data_root, tmp_path, monkeypatch):
    options = ["--shards=6", f"--export={tmp_path}/manifest"]
    monkeypatch.setattr(
        sys, "argv", ["llm", "shard_manifest", f"{data_root}/sf0.001", *options]
    )
    runpy.run_module("ritornello.llm", run_name="__main__")
    assert (
        spark.read.parquet(f"{tmp_path}/manifest").select("shard").distinct().count()
        == 6
    )
