"""Small synthetic corpora and related test helpers."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.llm.plain import Corpus

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two words here",
    "nul\x00byte ünï 漢字 😀 " * 40,
    "a" * 700,
    "ab " * 300,
    "same line\nsame line\n\n \n \nsame line \nother",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id variant key head first start size node group digest kept score label weight content row page hits "
    "secrets matched original n_words n_removed token_ids owner cutoffs signal count"
).split()


def generate_text(seed: object, n_words: int, n_distinct: int = 5000) -> str:
    """Generate deterministic text from random words of three to eight letters."""
    word_ids = random.Random(str(seed)).choices(range(n_distinct), k=n_words)
    return " ".join(
        "".join(random.Random(n).choices("ghiklmnoprstu", k=3 + n % 6))
        for n in word_ids
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    tokens = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def generate_overlapping_corpus(seed: int, n_docs: int) -> Corpus:
    """Generate documents with unordered ids from overlapping segments of a few source texts, some highly repetitive."""
    rng = random.Random(seed)
    sources = [generate_text((seed, n), 300) for n in range(4)] + [
        generate_text(seed, 300, n_distinct=2),
        "ßé€ x " * 200,
    ]
    texts = []
    for doc_index in range(n_docs):
        segments = [generate_text((seed, doc_index, "own"), rng.randrange(40))]
        for source in rng.choices(sources, k=rng.randrange(4)):
            start = rng.randrange(len(source))
            segments.append(
                source[start : start + rng.randrange(900)].replace(
                    " ", rng.choice("   \n"), 3
                )
            )
        rng.shuffle(segments)
        texts.append(" ".join(segments))
    texts += texts[:5] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def corpus_to_arrow(corpus: Corpus, id_column: str = "doc_id") -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in corpus], schema
    )


def documents(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Convert the corpus to a DataFrame with the full document table schema."""
    docs = spark.createDataFrame(corpus_to_arrow(corpus))
    return docs.withColumns(
        {
            "lang": lit("en"),
            "source": lit("web"),
            "n_chars": length("text").cast("long"),
        }
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def read_corpus(folder: str, table: str = "documents", *columns: str) -> list[tuple]:
    """Read ``columns`` (by default the first two) from a test data table as row tuples."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet").select(columns or [0, 1])
    return list(zip(*arrow_table.to_pydict().values()))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` (names or SQL expressions) into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.selectExpr("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
