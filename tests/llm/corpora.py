"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from skyalmanac.plans.columns import small_frame

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "key row outcome line copy repeats score ids spans kept size digest text_hash bytes set_id notices".split()


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random synthetic words with occasional newlines."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aéiolnrstk")
    separators = " " * 20 + "\n"
    words = (
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "  two  spaces\r\nand a ▁mark, <s> <|endoftext|> <|ENDOFTEXT|>",
    "日本語 \U0001f600 é ΟΔΟΣ İ \x00   end",
    "a" * 20_000,
    prose(99, 400_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (3, "one"),
    (3, "same id, other text"),
    (-5, "negative id"),
]


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding a column for each conflicting name."""
    schema = "doc_id bigint, text string, source string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    padded_rows = [(*(*row, None)[:3], *CONFLICTING_COLUMN_NAMES) for row in rows]
    return small_frame(spark, padded_rows, schema).repartition(num_partitions)


def load_sample_texts(root: str) -> dict[int, str]:
    """Load the document texts in `root` keyed by doc_id, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{root}/documents.parquet").to_pylist()
    }
