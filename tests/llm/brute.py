"""Plain restatements of the operators for small inputs, and rows for edge cases."""

import random

SCHEMA = "doc_id long, text string, size int, band string, hash long"


def words(text):
    return (text or "").encode().split()


def shingles(text, size):
    w = [x.lower() for x in words(text)]
    if not w:
        return set()
    return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))}


def groups(docs, size, percent):
    """doc_id to the smallest doc_id that links lead to, by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def without_repeats(docs, size=50):
    """doc_id to (words removed, words kept) by looking up every window."""
    first, out = {}, {}
    for i, t in sorted(docs):
        w = words(t)
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    for i, t in docs:
        w = words(t)
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(gone), " ".join(x.decode() for k, x in enumerate(w) if k not in gone))
    return out


def copies(seed=1, n=60):
    """Made-up documents: groups of near copies of a few bases, shared passages, repeats."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    prose = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    bases, passage = [prose(150) for _ in range(3)], prose(70)
    docs = []
    for i in range(n):
        w = list(rng.choice(bases)) if i % 3 else prose(rng.randint(1, 200))
        for _ in range(rng.randint(0, 9) if i % 3 else 0):
            w[rng.randrange(len(w))] = rng.choice(vocabulary).upper()
        if i % 7 == 0:
            at = rng.randint(0, len(w))
            w[at:at] = passage
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(w)))
    return docs


def odd_rows():
    """NULL, empty and blank texts, a repeated row, a missing id, other scripts, one long
    word and a long text, with columns whose names operators use themselves."""
    texts = [None, "", " \n\t ", "one", "two words", "two words", "ÄÖ 日本語    x 🙂", "a" * 5000, "ab cd " * 20000]
    rows = [(i, t, 1, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "no id here", None, None, 3), (None, None, None, None, None)]
