"""Small synthetic text corpora for tests."""

from collections.abc import Iterable, Sequence
from random import Random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12345 !?",
    "It's  two spaces, then.\n\n A line\x1c\x00end ",
    "İstanbul STRAẞE é. ́a ΟΔΟΣ. 東京　です 🙂🙂",
    "a<|endoftext|>, b",
    "ab" * 20_000,
    "a long text goes on " * 20_000,
]

# Generates texts dense in characters that affect token boundaries.
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("aAbsté1 \n\t.,'! \u0085 ́—東İ", max_size=30), min_size=1
)

_INTERNAL_COLUMN_NAMES = (
    "id row key size n bucket shard slot label score kept cell chance probability sampled topic "
    "n_tokens document class root component sketch entry vector query low _key"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns(
        {name: lit("extra") for name in [*_INTERNAL_COLUMN_NAMES, "with.dot"]}
    )


def generate_text(rng: Random, num_words: int, alphabet: str = "aeioulmnrst") -> str:
    """Generate sentences of random words using the given alphabet."""
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("bcdfg", k=8))
    return " ".join(words)
