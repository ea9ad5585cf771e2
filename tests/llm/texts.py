"""Small documents for the tests; all texts in them are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, _bucket long, hits string, id long, node long"


def documents(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, 7, "x", 3, 4) for i, t in rows], SCHEMA)


def odd_texts():
    """Null, empty, blank, very long, tied and repeated texts."""
    rng = random.Random(11)
    words = ["alpha", "Beta", "gämma", "delta1", "x", "🙂", "épsilon", "zeta"]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long), (7, long[:-40] + " end"), (8, "one"), (9, "a b c d")]
