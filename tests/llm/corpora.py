"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht eine ein als".split(),
}
SYLLABLES = (
    "ban cor dul fen gim hol jas kel lun mor nep pol ras sten tur vim wal zor".split()
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept size count score word bits rank level target copies label locator component preference document n_rows "
    "bucket set found words prompt _salt _locator_0 _metadata listed_doc_id text_hash"
).split()


def generate_text(n_words: int, seed: int, language: str = "en") -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS[language])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) + rng.choice(
            ["", "", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "one two\n",
    "Éa éa b \U0001f600 x\x1c İ\x00",
    "a b c d e a b c d e a\n\na b\na b\n \n ",
    "x " * 40,
    "#*$%&|<> " * 3,
    "w" * 30_000,
    generate_text(30_000, seed=1),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{Path(data_dir, name)}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()
