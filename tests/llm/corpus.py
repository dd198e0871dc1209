"""Small made-up corpora for the tests; secrets and phrases in them are invented."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 5))) for _ in range(n)]


def documents(spark, texts, lang=lambda i: "en"):
    """Rows with the given texts, a column whose name clashes with results, a repeated row and nulls."""
    rows = [(i, t, lang(i), f"s{i % 2}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, texts[-1], None, None, None), (len(rows), None, None, None, None)], SCHEMA)


def odd_texts(seed=1):
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randint(1, 60))) for _ in range(30)]
    return texts + ["", " \n\t ", "Ünï çödé x", "a" * 5000, texts[3], texts[3] + " end", "\n".join(texts[:4])]
