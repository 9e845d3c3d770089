"""Test the corpus pipeline stage by stage on the sample, and end to end on edge-case and empty input."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from casalens.llm.corpus import read
from casalens.llm.pieces import decode, load_vocabulary
from casalens.sources.scratch import materialize
from tests.llm.texts import documents, make_edge_case_rows, words_of


@pytest.fixture(scope="module")
def stages(spark, sample) -> list[pd.DataFrame]:
    """Return the sample documents followed by each stage's output, with the last decoded back to text."""
    stage_dfs = [read(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [
        df.toArrow().to_pandas()
        for df in (*stage_dfs[:-1], decode(stage_dfs[-1], load_vocabulary()))
    ]


@pytest.mark.parametrize(
    ("stage", "column", "clean"), [(1, "toxic", 0), (2, "quality", 1)]
)
def test_filters_keep_clean_and_drop_toxic_or_low_quality_documents(
    stages, sample, stage, column, clean
):
    input_pdf = stages[stage - 1].merge(pd.read_parquet(f"{sample}/labels.parquet"))
    retention_rates = (
        input_pdf.doc_id.isin(stages[stage].doc_id).groupby(input_pdf[column]).mean()
    )
    assert retention_rates[clean] > 0.98 and retention_rates[1 - clean] < 0.15


def test_removes_duplicates_and_rebalances_sources(stages):
    filtered, deduplicated, mixed = stages[2:5]
    assert (
        deduplicated.text.is_unique
        and 0.85 * len(filtered) < len(deduplicated) < filtered.text.nunique()
    )
    assert (
        len(mixed.merge(deduplicated)) == len(mixed)
        and mixed.doc_id.value_counts().max() == 3
    )
    words_before, words_after = (
        pdf.text.map(words_of).map(len).groupby(pdf.source).sum()
        for pdf in (deduplicated, mixed)
    )
    assert words_after.sum() == pytest.approx(words_before.sum(), rel=0.02)
    assert words_after[2::3].mean() / words_after[::3].mean() == pytest.approx(
        3, rel=0.1
    )


def test_decoded_pieces_match_mixed_documents(stages):
    mixed, decoded = (sorted(zip(pdf.doc_id, pdf.text)) for pdf in stages[4:])
    assert decoded == mixed


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_runs_end_to_end_without_labels(spark, sample, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    output_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(output_rows) == bool(rows) and all(
        row.lossless and row.n_pieces and row.score == "extra" for row in output_rows
    )
