"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi nu pe ra si to vé wü ban der fin gol hum jes".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block bucket chunk chunks component_id detections doc fingerprint group ids key label "
    "labels length n_words node offset order piece pool rank root row score shard size slot spans "
    "term vector words"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "\x00",
    "🛴" * 40,
    "İ ǅ ß x y\x1cz",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and paragraphs of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(4, 16))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        parts += [sentence.capitalize(), rng.choice([". ", ". ", ". ", ".\n"])]
        n_words -= sentence_length
    return "".join(parts).strip()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with ``CONFLICTING_COLUMNS`` set to null."""
    return _with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def make_embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, Sequence | None]]
) -> DataFrame:
    """Create a DataFrame of ``vec_id`` and ``embedding``, with ``CONFLICTING_COLUMNS`` set to null."""
    return _with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(None).cast("string"))
    )
