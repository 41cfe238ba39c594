"""Small test corpora. All texts, insults and licence notices in them are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba ce di fo gu ha je ki lu ma ne po qué ra ße tö vu wa xi zo".split()
# Column names that the operators use internally, plus two that need quoting.
_CONFLICTING_COLUMNS = (
    "at before component_id content cuts document draw end file fingerprint first ids item_ids key "
    "label leads mask matches n_rows n_words origin part piece position rank row rows score shard "
    "size slot spans start words _metadata a.b"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate text from random words so that different texts do not accidentally overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, duplicate IDs, and blank, short, long and duplicate texts."""
    return [
        (901, None, "a"),
        (902, "", None),
        (903, " \t\n\v\f\r", "a"),
        (904, "One", "b"),
        (905, "two Words KİÉ\x00\x1c😀,", "b"),
        (906, generate_text(80, 906), None),
        (906, generate_text(80, 906), None),
        (907, generate_text(70, 907), "a"),
        (907, generate_text(60, 9070), "b"),
        (908, generate_text(70, 907), "a"),
        (None, generate_text(65, 909), "b"),
        (-5, generate_text(40_000, 910), "long"),
        (911, "x" * 30_000, "long"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, optionally with conflicting columns."""
    docs = spark.createDataFrame(
        [(*row, "a")[:3] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)
    return docs.withColumns(
        {name: F.lit(name) for name in _CONFLICTING_COLUMNS if clashing}
    )


def spaced_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows or a DataFrame to deterministically ordered tuples for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
