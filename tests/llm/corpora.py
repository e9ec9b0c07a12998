"""Small corpora. All their texts, junk and quotations are made up for the tests."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly wh".split(),
    "de": "sch ung keit ein ver ge be ch ü ä tz pf lich au".split(),
    "fr": "é è eau oi que ment ier aux ç elle ou ré vi".split(),
    "es": "ción ñ ll rr ado ez ja ue ó í ga bo os".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept n_words text_hash copies count document identity shard slot block rank rule start "
    "end size label quality domain rate posteriors matches ids digest hub component_id visit target"
).split()


def prose(random: Random, words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES[lang], k=random.randint(2, 4)))
        for _ in range(words)
    )


def junk(random: Random, words: int) -> str:
    return " ".join(
        word + random.choice("#$%&*") * 3 for word in prose(random, words).split()
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, a very long text, and duplicate rows and ids."""
    random = Random(0)
    duplicate_text = prose(random, 60)
    long_word = "é" * 70_001
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, f"{prose(random, 90_000)}\n{long_word} {long_word}"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, prose(random, 70)),
        (6, prose(random, 55)),
        (None, prose(random, 60)),
        (None, None),
        (-(2**63), "\0 \N{GRINNING FACE}\N{NO-BREAK SPACE}x"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text[, lang]) rows, with extra columns to catch name collisions."""
    df = make_df(spark, "doc_id bigint, text string, lang string", list(rows))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def run_sql_definition(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).fetchall()
