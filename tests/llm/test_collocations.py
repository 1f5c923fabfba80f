"""Collocations against a plain count of every phrase, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from sessionflow.llm.collocations import collocations


def plain(rows, support, longest, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        of = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                of.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, of in counts.items():
        chosen = {p: a for p, a in of.items() if len(p) > 1 and a >= support}
        inside = {p[i:j] for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (i, j) != (0, len(p)) and a >= of[p[i:j]]}
        found = []
        for p, a in chosen.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_bytes", [1, 4000, 1 << 24])
def test_all_phrases_are_found_with_exact_counts(spark, part_bytes):
    rng = random.Random(3)
    syllables = ["on", "Of", "the", "é", "ß", "new", "York", "İ", "\xa0x", "a\x00b", "z" * 40]
    sep = [" ", " ", " ", " ", "  ", "\t", ", ", "\n", ".", "\x1f"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(syllables) + rng.choice(sep) for _ in range(rng.randint(0, 90)))) for _ in range(120)]
    rows += [("fr", None), ("fr", ""), (None, " \t\n"), *[("en", "the same words again and again, the same words")] * 30, ("xx", "once only")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(4)
    got = [tuple(r) for r in collocations(docs, support=6, longest=5, top=40, part_bytes=part_bytes).collect()]
    assert sorted(got) == plain(rows, 6, 5, 40)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
