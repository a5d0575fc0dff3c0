"""Small test corpora. Their languages, toxic terms and PII are all synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gablemark.llm.tables import CORPUS_TABLES
from tests.helpers import table

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "ri", "so", "pe"),
    "bb": ("sch", "ung", "ber", "ein", "ach", "zü", "keit", "ö"),
    "cc": ("eau", "oi", "què", "ment", "ille", "é", "aux", "ç"),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_cell _key _rank _salt address component_id content count fingerprint group kept lang_pred "
    "length masked n_bytes n_links node part pattern probability rank rejected root score selected "
    "shard spans start verdict"
).split()


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="aa", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


EDGE_CASE_DOCUMENTS = [
    make_document(1001, None, None, None),
    make_document(1002, ""),
    make_document(1003, " \n\t "),
    make_document(1004, "12 345 !?"),
    make_document(1005, prose(1005, 120_000)),
    make_document(1006, prose(1006, 50), source=None),
    make_document(1006, prose(1006, 50), source=None),
    make_document(None, prose(1007, 50)),
    make_document(1008, prose(1008, 50, "bb"), lang=None),
    make_document(-1009, "😀 " + prose(1009, 50, "cc") + " \x00", "cc"),
]


def make_corpus_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with three partitions and extra columns that expose name collisions."""
    df = table(spark, CORPUS_TABLES[name], rows).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_corpus_df(spark, "documents", rows)


def of_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
