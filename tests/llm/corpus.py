"""Builders for small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from portcullis.sources.frames import literal_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "ing",
    "ly",
    "ou",
    "st",
    "ble",
    "wa",
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\x0b\x0c\r",
        "one",
        "One two",
        "one TWO three",
        "a\x00b \x00",
    ),
    *("no break space\x85line \x1c\x1f", "ÉCOLE école Straße İ", "蜘蛛 🕷🕷 \U0010ffff"),
    *(
        "it's we'll THEY'RE 12345 ½ x²",
        "  lead  and trail  \n ",
        "<|endoftext|> #*$%&|<>",
        "?! 42",
    ),
]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "count",
        "words",
        "key",
        "score",
        "version",
        "member",
        "counts",
        "limits",
    ),
    *(
        "page",
        "views",
        "set",
        "hashes",
        "row_key",
        "label",
        "stays",
        "range",
        "a.b",
        "first",
    ),
)


def generate_text(
    rng: random.Random, n_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    """Generate random words of one to four syllables, with occasional line breaks."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 24 + "\n") for word in words).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable, partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or tuples of its leading columns."""
    records = []
    for i, row in enumerate(rows):
        doc_id, text, *rest = row if isinstance(row, tuple) else (i, row)
        lang, source = (*rest, *("en", "web")[len(rest) :])
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return literal_frame(spark, records, DOCUMENTS_SCHEMA).coalesce(partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and filters must preserve."""
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *extra_columns), lit("untouched"))
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over ``columns`` (all columns by default)."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
