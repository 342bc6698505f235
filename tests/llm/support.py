"""Test helpers and small corpora. All texts are synthetic."""

import random
from contextlib import contextmanager

from almoner.operators.bounded import create_local_df
from almoner.session import temporary_conf

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two\u00a0words\u2003joined here",
    "İSTANBUL ÉCOLE ǅ ß \u212a Straße",
    "emoji 😀😀 and a nul \x00 byte",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a a a a a a",
    "#*$%&|<> !!! ...",
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a deterministic text of synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df, *names):
    """Add columns whose names collide with those an operator creates, plus one whose name requires quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def sorted_tuples(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def count_shuffled_rows(collected_df, column):
    """Count the rows written by shuffles that include ``column``.

    The DataFrame must already have been collected with adaptive query execution disabled.
    """
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count


@contextmanager
def disable_broadcast_joins(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
