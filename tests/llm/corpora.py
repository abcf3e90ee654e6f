"""Small test corpora. All text defined here is synthetic."""

import random

import duckdb
from pyspark.sql.functions import lit

from garimpo.llm.corpus import SCHEMAS
from tests.support import create_df, read_table_rows

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ão él".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block bucket component count group id_hash ids key kind n position record row score seed "
    "shard spans text_hash toxic value word words"
).split()


def generate_text(seed, num_words=80):
    """Generate sentences of random pseudo-words, some of which occur frequently."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(tokens[start : start + 10]) for start in range(0, num_words, 10)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('  \n')}" for sentence in sentences
    ).strip()


def replace_random_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "q" + "".join(rng.choices(SYLLABLES, k=4))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "Um"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(5)),
    (7, generate_text(7)),
    (7, generate_text(70)),
    (None, generate_text(8)),
    (None, None),
    (
        -9,
        "Ação  É\xa0it's we'll 12,5!! 🚀 漢字。\0 x 　y\r\n\r\n  a  <|endoftext|>b \x1c\x85 ",
    ),
    (10, generate_text(10, 30_000)),
    (11, "z" * 20_000),
    (2**62, "a a a a\na a a a\n\n\na b c"),
]


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) rows, with optional language and source."""
    return create_df(spark, rows, SCHEMAS["documents"])


def create_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Create documents with null language and source, plus extra columns with conflicting names."""
    return documents(spark, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def read_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def run_sql(data_dir, query):
    """Run a DuckDB query against the documents table in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(query).fetchall()
