"""Small made-up documents with odd rows, for the tests of text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, score string"


def odd_documents(seed: int = 1) -> list[tuple]:
    """Copies, near copies, a passage that several texts share, empty, null, long and repeated rows."""
    rng = random.Random(seed)
    words = ["The", "and", "ration", "éclair", "über", "pan", "Stone", "river", "10", "日本", "x"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) + str(rng.randint(0, 60)) for _ in range(n))

    shared, long_text = prose(50), prose(3000)
    texts = [prose(rng.randint(1, 120)) for _ in range(25)]
    texts += [texts[3], texts[3], texts[4] + " end", prose(20) + shared + prose(9), shared, prose(3) + shared + prose(30)]
    texts += [None, "", " ", "\n\t", "word", "two words", "a" * 900, "ab " * 300, long_text, long_text[:5000] + "." + long_text[5000:]]
    rows = [(i, t, "en" if i % 5 else None, None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id", None, None)]
