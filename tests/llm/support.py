"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_df
from tradelake.schemas import LONG, STRING, schema

DOCUMENT_SCHEMA = schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """row place variant count size lines runs digest owner bucket block slot epoch offset length rank part host
    kept label weight n_removed sequence_id component_id"""


def make_documents_df(spark, rows):
    """Build a documents DataFrame from texts (ids start at 0) or ``(doc_id, text[, source[, lang]])`` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [dict(zip(("doc_id", "text", "source", "lang"), row)) for row in rows_with_ids],
    )


def add_conflicting_columns(df):
    """Add extra columns whose names may collide with an operator's own columns."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS.split()
            if name not in df.columns
        ),
    )


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def read_input_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read an input Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def uses_python_workers(df) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
