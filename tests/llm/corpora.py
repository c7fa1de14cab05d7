"""Synthetic corpora and brute-force reference implementations shared across tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.llm.plans import CORPUS_TABLES
from tests.support import create_df

#: Limits low enough that a few dozen rows require multiple tiles, salts and union-find levels.
SMALL_LIMITS_CONF = {
    "spark.newsloom.tileRows": 6,
    "spark.newsloom.edgesPerTask": 60,
    "spark.newsloom.hotKeyRows": 2,
    "spark.newsloom.broadcastBytes": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "x",
    "a\x00b c d　e",
    "É İ ß 🧪 한글\r\n𠀀",
    "long " * 20_000 + "end",
]


def generate_text(seed: int, num_words: int = 40) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdegiklmnorstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int = 1) -> str:
    """Return ``text`` after ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.randrange(10**9), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], *extra_cols: str
) -> DataFrame:
    """Build a documents table from ``(doc_id, text)`` rows, with ``extra_cols`` to test internal column collisions."""
    df = create_df(
        spark,
        CORPUS_TABLES["documents"],
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    return df.withColumns({name: lit("mine") for name in extra_cols})


def reference_component_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
