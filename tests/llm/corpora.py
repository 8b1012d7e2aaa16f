"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï çödé 漢字 🙂🙂 ΟΔΟΣ e\u0301 İ",
    "nul\x00inside and\xa0no-break\u2003em \x85 next\x1cline",
    "it's  they'll\n\n\n  12,345.6 <|endoftext|>  <|endoftext|><|startoftext|> end ",
]

# Names that collide with the operators' internal columns and tables, plus two that need quoting.
COLLIDING_COLUMNS = (
    "doc version key line count rank start segment found docs row set item size first mask numbers "
    "signals group bin _part a.b `"
).split()


def generate_prose(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word_id = rng.randrange(vocabulary)
        word = "".join(
            "bdgklmnr"[word_id >> s & 7] + "aeio"[word_id >> s + 3 & 3]
            for s in (0, 5, 9)
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.25
            else word
        )
        words.append(word + ("." if rng.random() < 0.08 else ""))
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[f"edit{seed}"], [], [words[index]] * 2])
    return " ".join(words)


def numbered(texts: Sequence[str | None], seed: int = 0) -> list[Document]:
    """Pair the texts with unique, shuffled IDs, including negative and very large values."""
    ids = [(i - 3) * 2**40 + i for i in range(len(texts))]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def documents(
    spark: SparkSession, rows: Sequence[Document], **columns: list
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, the given string columns and `COLLIDING_COLUMNS`."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        }
    )
    extra_columns = (lit("extra").alias(name) for name in COLLIDING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def keeps_extra_columns(rows: Sequence[dict]) -> bool:
    """Return whether all `COLLIDING_COLUMNS` values are unchanged."""
    return all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)


def assert_equals_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches a DuckDB query over the corpus in `data_dir`, ignoring row order."""
    db = duckdb.connect()
    for name in ("documents", "embeddings"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    expected = db.sql(sql)
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
