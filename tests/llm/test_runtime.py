import shutil
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from rosterlab.llm.bpe import decode_ids, encode_texts
from rosterlab.llm.packing import split_into_pieces
from rosterlab.llm.runtime import distribute_file
from tests.llm.corpora import documents
from tests.llm.test_tokens import BYTES, reference_token_ids


def read_on_executor(spark, distributed_file):
    @arrow_udf("STRING")
    def read_content(ids: pa.Array) -> pa.Array:
        return pa.array([Path(distributed_file.local_path()).read_text()] * len(ids))

    return spark.range(1).select(read_content("id")).first()[0]


def test_distributed_files_with_same_name_do_not_collide(spark, tmp_path):
    path = tmp_path / "words.txt"
    distributed_files = []
    for content, path_or_uri in (("first", str(path)), ("second", path.as_uri())):
        path.write_text(content)
        distributed_files.append(distribute_file(spark, path_or_uri))
    assert [read_on_executor(spark, file) for file in distributed_files] == [
        "first",
        "second",
    ]


def test_tasks_do_not_read_original_tokenizer_path(spark, tmp_path):
    path = str(shutil.copyfile(BYTES, tmp_path / "own.json"))
    docs = documents(spark, [(1, "a cat")])
    decoded = decode_ids(encode_texts(docs, path), path)
    pieces = split_into_pieces(docs, path, 9, end_id=1)
    Path(path).write_text("no longer a tokenizer")
    assert decoded.first().decoded == "a cat"
    assert pieces.first().ids == [*reference_token_ids(BYTES, "a cat"), 1]
