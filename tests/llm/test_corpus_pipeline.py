"""End-to-end corpus pipeline tests. The email address in the test corpus is fictitious."""

from itertools import pairwise

import corpus_pipeline
from clinifeed.llm.tables import documents
from clinifeed.sources.workspace import materialize
from tests.llm.corpus import generate_text, read_rows, write_corpus
from tests.support import parametrize_data_dirs, values


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 300)) for i in range(100)]
    dirty_rows = [
        (100, "too short"),
        (101, generate_text(101, 100).replace(" ", " | ")),
        (102, clean_rows[0][1].replace(" ", "", 1)),
        (103, clean_rows[1][1] + " more"),
        (104, generate_text(104, 100) + " ann@example.org"),
    ]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + dirty_rows, [(i, 1, 0) for i in range(60)]
    )
    stage_dfs = [documents(spark, corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1], corpus_dir), corpus_dir)
        )
    ids = [set(values(df, "doc_id")) for df in stage_dfs]
    assert [sorted(before - after) for before, after in pairwise(ids)] == [
        [100, 101],
        [102],
        [103],
        [],
        [],
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    expected = [*clean_rows, (104, generate_text(104, 100) + " [EMAIL]")]
    expected_with_lengths = [(doc_id, text, len(text)) for doc_id, text in expected]
    assert values(stage_dfs[-2], "doc_id", "text", "n_chars") == expected_with_lengths


@parametrize_data_dirs("awkward", "empty")
def test_pipeline_handles_edge_cases_and_empty_tables(spark, data_dir):
    packed_ids = values(
        corpus_pipeline.run(spark, data_dir).filter("start = 0"), "doc_id"
    )
    assert packed_ids == ([None, -(2**63), 3, 9] if read_rows(data_dir) else [])
