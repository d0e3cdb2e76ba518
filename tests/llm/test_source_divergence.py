"""Word shares of sources against plain Python integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lotmark.llm import source_divergence

# Columns that the operator must not mix up with its own.
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def made(seed=3):
    draw = random.Random(seed)
    words = ["Über", "naïve", "ÉCOLE", "日本", "don't", "x1y", "İx", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnopqrst")]
    rows = []
    for i in range(160):
        source, lang = f"s{draw.randrange(6)}", draw.choice(["en", "de", None])
        favoured = words[int(source[1:]) % 5 :: 5] if draw.random() < 0.5 else words
        rows.append((i, " ".join(draw.choices(favoured, k=draw.randrange(80))), lang, source))
    # No terms, null values, a repeated row, a language below the least count.
    odd = [(1, "42 !", "en", "bare"), (2, None, "en", None), (2, None, "en", None), (3, "solo", "la", "s1"), (4, "", "la", "s2")]
    return rows + odd + rows[:1]


def expected(rows, least, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        counts[lang or "", source or ""].update(found)
        counts[lang or "", None].update(found)
        held[lang or ""].update(set(found))
    kept = {lang: [t for t, n in held[lang].items() if n >= least] for lang, _ in counts}
    shares = {}
    for (lang, source), count in counts.items():
        total = sum(count[t] for t in kept[lang]) + 5 * len(kept[lang])
        shares[lang, source] = {t: 1 + 10**9 * (count[t] + 5) // total for t in kept[lang]}
    for (lang, source), p in shares.items():
        if source is None:
            continue
        others = [(s, q) for (of, s), q in shares.items() if of == lang and s not in (None, source)]
        pairs = [(-sum(abs(p[t] - q[t]) for t in p), s.encode()) for s, q in others]
        terms = [(shares[lang, None][t] - p[t], t.encode()) for t in p if counts[lang, source][t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(x for x in terms if x[0] < 0)[:top])):
            for rank, (value, item) in enumerate(found, 1):
                yield lang, source, part, item.decode(), -value, rank


@pytest.mark.parametrize(("least", "top"), [(30, 50), (2, 3), (1000, 5)])
def test_equals_plain_counts(spark, least, top):
    docs = spark.createDataFrame([(*row, "x", 1) for row in made()], SCHEMA).repartition(4)
    found = source_divergence.divergence(docs, least, top)
    assert sorted(map(tuple, found.collect())) == sorted(expected(made(), least, top))


def test_many_sources_are_compared_in_tiles(spark):
    rows = [(i, f"one two{i % 3} {'three ' * (i % 7)}", "en", f"s{i % 300}") for i in range(600)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    found = source_divergence.divergence(docs, 2, 1)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 2, 1))


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 5)
    pieces = list(source_divergence.terms("Ab  cd\tefghijkl-é m".encode() * 9))
    assert len(pieces) > 9 and sum(pieces, []) == "ab cd efghijkl é m".replace("m", "mab cd efghijkl é " * 8 + "m").encode().split()


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
