import random

import pytest

DOCS = "doc_id long, text string, source string, score string, row int, bucket int, size int"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents of (doc_id, text) pairs; the other columns have names that clash."""
    def make(rows, sources=("a", None, "b")):
        full = [(i, t, sources[k % len(sources)], "x", 1, None, 3) for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, DOCS).repartition(3)
    return make


@pytest.fixture(scope="session")
def texts():
    """Invented texts: nothing, white space, one word, repeats, odd characters, a long one."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(400)}" for _ in range(60_000)]
    many = [" ".join(words[i * 90:i * 90 + 90]) for i in range(40)]
    return [None, "", " \n\t ", "one", "one", "a b c", "É é\x0bx\x0c #$ 　 漢字🙂", "<|endoftext|> a  b\n\n c",
            "z" * 5000, " ".join(words), *many, *many[:5], many[0].upper() + " new words at the end"]
