"""Tests that each pipeline stage removes only the documents it targets."""

import pytest

import corpus_pipeline
from tabwright.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tabwright.runtime import create_small_dataframe
from tests.helpers import latest_version_dir
from tests.llm.corpora import make_documents, random_text, random_words

ITEM = random_text("item", 25)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write 200 documents (every tenth with a synthetic insult), plus duplicates, a benchmark leak and edge cases."""
    texts = [
        " ".join(random_words(doc_id, 80, vocabulary=300))
        + " grubnik" * (doc_id % 10 == 0)
        for doc_id in range(200)
    ]
    texts += [
        texts[1].upper(),
        f"{texts[2]} more",
        f"{random_text('leak', 50)} {ITEM}",
        None,
        "",
        random_text("long", 50_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, random_text("no id", 30))]
    tables = {
        "documents": ([(*row, None, "web", None) for row in rows], DOCUMENTS),
        "labels": (
            [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(150)],
            LABELS,
        ),
        "benchmark": ([(0, ITEM)], BENCHMARK),
    }
    base_dir = tmp_path_factory.mktemp("corpus")
    for name, rows_and_schema in tables.items():
        create_small_dataframe(spark, *rows_and_schema).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return str(base_dir)


def test_each_stage_removes_only_targeted_documents(spark, data_dir, tmp_path):
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    before_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        after_df = spark.read.parquet(str(latest_version_dir(tmp_path) / stage_name))
        assert after_df.schema == before_df.schema
        removed_ids.append(
            sorted(row.doc_id for row in before_df.exceptAll(after_df).collect())
        )
        before_df = after_df
    assert removed_ids == [list(range(0, 200, 10)), [1, 3, 203], [201], [202]]
    assert tokens_df.filter("round_trips").count() == before_df.count() == 208 - 25


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, make_documents(spark, []), data_dir
        ).collect()
        == []
    )
