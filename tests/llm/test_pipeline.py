from collections import Counter

import corpus_pipeline
from ritornello.llm.folders import read_documents
from ritornello.sources.files import materialize
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns


def test_each_stage_consumes_previous_stage_output(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sample = read_documents(spark, data_dir)
    edge_case_df = table(
        spark, [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    )
    missing_id_df = sample.where("doc_id BETWEEN 20 AND 25").drop("doc_id", "source")
    for extra_df in (edge_case_df, missing_id_df, sample.where("doc_id < 10")):
        sample = sample.unionByName(extra_df, allowMissingColumns=True)

    results = [with_conflicting_columns(sample)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *document_dfs, packed_df = results
    assert all(result.dtypes == document_dfs[0].dtypes for result in document_dfs)

    raw, filtered, deduped, mixed = (
        Counter(collect_rows(result, "doc_id", "text")) for result in document_dfs
    )
    assert deduped < filtered < raw and filtered.total() > 0.75 * raw.total()
    assert (
        max(
            Counter(
                text for doc_id, text in deduped.elements() if doc_id is not None
            ).values()
        )
        == 1
    )
    assert set(mixed) < set(deduped) and max(mixed.values()) in (2, 3)
    assert Counter(
        collect_rows(packed_df.where("first_token = 0"), "doc_id")
    ) == Counter((n,) for n, _ in mixed.elements())


def test_empty_input_returns_no_batches(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
