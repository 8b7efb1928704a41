"""Small test corpora. All texts are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba ke li mo nu pra sto ver wi zen é ß".split()


def generate_text(seed, num_words):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text) pairs, or from texts, using their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, DOCUMENTS_SCHEMA).repartition(num_partitions)


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, null IDs, a shared ID, and an exact duplicate."""
    duplicate_row = (904, generate_text("twice", 60))
    rows = [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, generate_text("long", 40_000)),
        duplicate_row,
        duplicate_row,
    ]
    return [
        *rows,
        (905, generate_text("one", 50)),
        (905, generate_text("other", 50)),
        (None, generate_text("unnamed", 50)),
        (None, None),
    ]


def with_clashing_columns(docs_df, *names):
    """Add string columns with the given names, plus some that collide with the operators' internal column names."""
    return docs_df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*names, "key", "_work_0", "count", "a.b")),
    )


def assert_input_columns_preserved(result_df):
    assert {
        tuple(row)
        for row in result_df.select("key", "_work_0", "count", "`a.b`").collect()
    } == {("mine",) * 4}
