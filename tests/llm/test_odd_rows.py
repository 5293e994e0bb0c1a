"""Every text operator and pipeline stage on odd rows: NULLs anywhere, repeated rows, clashing columns, empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geopanel.llm import ( language_id
                          )

STORY = "the old boat left the quiet harbour before dawn and nobody on the pier saw which way it went that day"
BACKWARDS = " ".join(reversed(STORY.split()))
CLASHING = ("id", "key", "band", "n", "a", "b", "u", "v", "slot", "component_id", "n_shingles", "registers", "keep_id",
            "group_size", "text_sha256", "chunk", "tokens", "start", "length", "sequence_id", "offset", "lang_pred", "score", "spans",
            "item_id", "matches", "partners", "host", "path", "rule", "verdict", "block", "held_out", "toxic", "grade", "word")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, STORY, "en"), (1, STORY, "en"), (2, STORY, None), (3, None, None), (4, "", "en"), (None, STORY, "en"),
            (None, None, None), (5, "! ? 12", "xx"), (6, STORY + " again", "en"), (7, f"{BACKWARDS} " * 3000, "en")]
    plain = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return plain.select("*", *[F.lit(None).cast("string").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "some other words that no document of this small test has in this order at all"),
                           (None, ""), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages(spark, docs, folder, name, stage):
    last = stage is corpus_pipeline.STAGES[-1][1]
    found = stage(spark, docs, folder)
    rows = found.collect()
    assert {1, 7, None} <= {r.doc_id for r in rows}
    assert last or found.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_rows_without_an_id_are_judged_by_their_text(spark, docs):
    """Only texts without a letter go; repeated rows stay as often as they came."""
    found = sorted((r.doc_id or 0 for r in language_id.keep_identified(docs).collect()))
    assert found == [0, 1, 1, 2, 6, 7]
