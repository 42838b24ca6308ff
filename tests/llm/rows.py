"""Documents made up for the tests: prose of random words, copies, shared lines and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "né", "Sul", "k"]) for _ in range(rng.randint(1, 5))) for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    shared = [words(rng, 6) for _ in range(4)]
    texts = []
    for i in range(n):
        lines = [words(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), "\t" + rng.choice(shared).upper() + " ")
        texts.append("\n".join(lines))
    texts[7] = texts[3]
    texts[8] = texts[3].replace(" ", "  ", 1)
    texts[9] = texts[4] + " extra"
    texts[10] = words(rng, 9) * 8
    texts += [None, "", " \t ", "x", "\n\n\n", "a b K İ " * 5, "one line of text\none line of text\nONE LINE OF TEXT ",
              words(rng, 30_000), "mo " * 500]
    rows = [(i, t, "en", f"src{i % 3}" if i % 11 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[12], (12, words(rng, 30), "en", "src0", 1), (None, texts[3], None, None, None)]
