"""Small test corpora. All text is synthetic."""

import random

from tests.support import make_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zu", "pé", "dö", "gi"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "_row_key",
    "kept",
    "score",
    "spans",
    "node",
    "words",
    "tokens",
    "training",
    "a.b",
]


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count, seed):
    return " ".join(words(count, seed))


def make_edge_case_rows(long_words=60_000):
    """Return rows with null and duplicate ids, exact duplicates, and null, empty, blank, periodic and very long text."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (None, prose(70, "no id")),
        (None, None),
        (9003, prose(80, "twice")),
        (9003, prose(80, "twice")),
        (9004, prose(50, "one id")),
        (9004, prose(50, "two texts")),
        (-5, "Ünï code \x00 İ K 漢字 🙂 " + prose(40, "scripts")),
        (9005, "la " * 700),
        (2**62, prose(long_words, "long")),
    ]


def make_corpus_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    full_rows = [(*row, None, *CONFLICTING_COLUMN_NAMES[1:]) for row in rows]
    return make_df(
        spark, full_rows, f"doc_id long, text string, {extra_schema}", num_partitions
    )


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(
        tuple(row[name] for name in columns)
        for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
