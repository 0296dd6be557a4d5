import random

import pytest

WORDS = "the of and stone river hill cloud tree lamp fish bread night glass road song".split()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: nulls, empty and very long texts, copies, near copies, shared passages, repeated ids.

    The table also has columns whose names clash with those that operators use.
    """
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))

    passage, long_text = prose(70), prose(30_000)
    rows = [(0, None), (1, ""), (2, "   "), (3, "one"), (4, "one two"), (5, passage), (None, passage), (6, long_text)]
    rows += [(7, "Été à l’aube… 日本語 ǅ  é x\x1c y\r\n\tz")] * 2
    rows += [(i, f"{prose(20)} {passage}\n{prose(25)}") for i in range(10, 30)]
    rows += [(i, long_text.replace(WORDS[3] + "7", "changed" + str(i), 2)) for i in range(30, 36)]
    rows += [(i, "same words " * 60) for i in range(36, 44)]
    rows += [(44, prose(90)), (44, prose(90)), (45, long_text[5000:9000])]
    rng.shuffle(rows)
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows],
                                 "doc_id bigint, text string, node string, fingerprint int, place int").repartition(5)
