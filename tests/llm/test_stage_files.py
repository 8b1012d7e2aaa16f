import pytest
from pyspark.errors import SparkRuntimeException

from rosterlab.llm.stage_files import StageFolder, corpus_sizes
from tests.llm.corpora import documents, keeps_extra_columns, collect_dicts


def write_and_read_documents(spark, base_dir, rows):
    docs = documents(spark, rows, _metadata=["clashing"] * len(rows))
    docs.write.parquet(str(base_dir / "documents"), mode="append")
    return spark.read.parquet(str(base_dir / "documents"))


def test_failed_write_leaves_no_partial_table(spark, tmp_path):
    docs = write_and_read_documents(spark, tmp_path, [(1, "a"), (2, None)])
    output_dir = tmp_path / "out"
    failing_docs = docs.selectExpr(
        "IF(doc_id = 2, raise_error('stopped'), doc_id) AS doc_id"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        StageFolder(str(output_dir), docs).result("copy", lambda: failing_docs)
    assert not any(entry.is_dir() for entry in output_dir.iterdir())

    copied_rows = collect_dicts(
        StageFolder(str(output_dir), docs).result("copy", lambda: docs)
    )
    assert len(copied_rows) == 2 and keeps_extra_columns(copied_rows)


def test_rejects_existing_output_when_input_files_change(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    empty_docs = write_and_read_documents(spark, tmp_path, [])
    copied_docs = StageFolder(output_dir, empty_docs).result("copy", lambda: empty_docs)
    assert corpus_sizes({"copy": copied_docs}).collect() == [("copy", 0, 0)]
    with pytest.raises(FileExistsError, match="other input files"):
        StageFolder(output_dir, write_and_read_documents(spark, tmp_path, [(1, "a")]))
