"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrafold.llm.corpus import SCHEMAS

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku to mo na shi ra ye tsu".split(),
    "br": "brz wyk szcz dło gry pła cz ów nię ść".split(),
    "el": "κα λο με νι θε σου πρ ος τη φω".split(),
}
# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """document row key size origin words epoch spans score found value name position tokens template
    window item kept keeper copies label rank metadata fingerprint content candidates probe run width
    taken target""".split()


def get_sample_folder() -> str:
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table_name: str) -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{get_sample_folder()}/{table_name}.parquet").to_pylist()


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate `num_words` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`, padding missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from (doc_id, text, lang, source, n_chars) rows, with extra columns to test name collisions."""
    return table(spark, SCHEMAS["documents"], rows).withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("own"))
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents from `texts`, with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and blank texts, a duplicate row, a duplicate ID, and two very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4, 30)),
        (4, generate_text(4, 30)),
        (5, generate_text(5, 30)),
        (5, generate_text(6, 30)),
        (None, generate_text(7, 30)),
        (6, generate_text(8, 60_000)),
        (7, "ka" * 150_000),
    ]


def ids(rows: Iterable[Sequence]) -> list:
    """Return the first value of each row, sorted with nulls last."""
    return sorted((row[0] for row in rows), key=lambda value: (value is None, value))


def collect_by_id(df: DataFrame) -> dict:
    """Collect a DataFrame into a dictionary of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))
