"""Each operator against a plain version of itself, on small texts made up here."""

import collections
import random
import re

import numpy as np
import pytest

from sessionflow.llm import (
    bpe,
    decontamination,
    html_text,
    language_model,
    near_duplicates,
    quality_model,
    quality_rules,
    repeated_passages,
    secret_scan,
    toxicity,
)

SCHEMA = "doc_id long, text string, n_words string, doc string, part string"


def table(spark, texts):
    """Texts numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "ti", "on", "ré", "sh"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    long = prose(rng, 3000)
    words = long.split()
    edited = " ".join("new" if i % 40 == 7 else w for i, w in enumerate(words))
    passage = prose(rng, 30)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(20)]
    shared = [f"{prose(rng, 40)} {passage} {prose(rng, 25)}" for _ in range(6)]
    return [None, "", " \n\t ", "word", "word", long, long, edited, "a b c " * 40, *base, *shared, "x" * 5000, "İ é ́ \x85 tail"]


def test_repeated_passages_match_brute_force(spark, texts):
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated(table(spark, texts)).collect()}
    first = {}
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(words), len(gone), kept)


def test_near_duplicates(spark, texts):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    expected = {i: i for i in range(len(texts))} | {4: 3, 6: 5, 7: 5}
    assert got == expected
    left = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert left.columns == ["doc_id", "text", "n_words", "doc", "part"]
    assert left.count() == len(texts) - 3


def test_near_copies_among_texts_with_a_common_passage(spark):
    rng = random.Random(6)
    passage = [f"p{k}" for k in range(70)]
    pairs = []
    for i in range(150):
        own = [f"w{i}x{k}" for k in range(30)]
        pairs += [" ".join(passage + own), " ".join(passage + [f"new{k}" if k in (7, 15, 23) else w for k, w in enumerate(own)])]
    order = rng.sample(range(300), 300)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, [pairs[k] for k in order])).collect()}
    at = {k: i for i, k in enumerate(order)}
    assert got == {at[k]: min(at[k], at[k ^ 1]) for k in range(300)}


def test_near_copies_close_to_the_threshold(spark):
    rng = random.Random(8)
    pairs = []
    for i in range(60):
        own = [f"w{i}x{k}" for k in range(100)]
        replaced = set(rng.sample(range(100), 18))
        pairs += [" ".join(own), " ".join(f"new{i}x{k}" if k in replaced else w for k, w in enumerate(own))]
    # A chain: each text is a near copy of the next, but not of the one after it.
    chain = [[f"c{k}" for k in range(100)]]
    for i in range(30):
        replaced = set(rng.sample(range(100), 15))
        chain.append([f"c{i}x{k}" if k in replaced else w for k, w in enumerate(chain[-1])])
    docs = table(spark, pairs + [" ".join(t) for t in chain])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {k: k - k % 2 if k < 120 else 120 for k in range(120 + len(chain))}


def test_edit_distance_matches_full_table():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        most = rng.randrange(13)
        found = near_duplicates.edit_distance(np.array(a, np.uint32), np.array(b, np.uint32), most)
        assert found == (row[-1] if row[-1] <= most else None)
        if a and b:
            assert row[-1] <= near_duplicates.anchored_edits(np.array(a, np.uint32), np.array(b, np.uint32)) <= len(a) + len(b)


def test_contamination_matches_brute_force(spark, texts):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    long = words(texts[5])
    items = [(1, " ".join(long[50:75]).upper()), (2, "Word!"), (2, " ".join(long[500:509])), (3, None), (4, "..."), (None, "a b c"), (5, prose(random.Random(9), 20))]
    items.append((6, " ".join([*long[900:905], "other", *long[906:910]])))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination(table(spark, texts), bench).collect()}
    for i, t in enumerate(texts):
        doc, hit, ids = words(t), set(), set()
        for key, item in items:
            item = words(item)
            n = min(10, len(item))
            for s in range(len(item) - n + 1 if n else 0):
                for k in range(len(doc) - n + 1):
                    if doc[k : k + n] == item[s : s + n]:
                        hit |= set(range(k, k + n))
                        ids |= {str(key)} if key is not None else set()
        row = got[i]
        assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (len(doc), len(hit), sorted(ids), bool(hit)), i
    assert "6" in got[5]["near_item_ids"] and "6" not in got[5]["item_ids"]


def test_near_passage_without_its_rarest_words(spark):
    item = [f"w{k}" for k in range(12)]
    # The words at 5 and 6 are the rarest of every window, and stand elsewhere in the corpus.
    common = " . ".join([" ".join(reversed(item[:5] + item[7:]))] * 5)
    changed = [[5], [6], [5, 6], [4, 5, 6]]
    texts = ["w5 x w6 x x", common, *(" ".join("other" if k in gone else w for k, w in enumerate(item)) for gone in changed)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: r["near_item_ids"] for r in decontamination.contamination(table(spark, texts), bench).collect()}
    assert found == {0: [], 1: [], 2: ["1"], 3: ["1"], 4: ["1"], 5: []}


def test_repeated_rows(spark):
    rng = random.Random(8)
    passage = prose(rng, 25)
    leak, clean = f"{prose(rng, 30)} {passage} {prose(rng, 30)}", prose(rng, 50)
    rows = [(1, leak), (1, leak), (1, clean), (None, leak + " x"), (None, leak + " x"), (2, prose(rng, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = decontamination.contamination(docs, bench).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"], r["item_ids"] == ["7"]) for r in found) == [(0, 25, True), (0, 25, True), (1, 0, False), (1, 25, True), (1, 25, True), (2, 0, False)]
    clean_rows = sorted(tuple(r) for r in decontamination.drop_contaminated(docs, bench).collect())
    assert clean_rows == [rows[2], rows[5]]
    own = decontamination.drop_contaminated(docs.selectExpr("*", "'own' AS _doc"), bench)
    assert sorted(tuple(r) for r in own.collect()) == [(*rows[2], "own"), (*rows[5], "own")]
    left = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(left) == 4 and set(left) == set(rows)


def test_quality_counts_and_cascade(spark, texts):
    odd = [*texts, "a b c a b c\n\nx\nx \nx", "AAA BBB! " * 60, "one two three four five\n" * 3, "the## cat## " * 40]
    got = {r["doc_id"]: r for r in quality_rules.assess_quality(table(spark, odd)).collect()}
    for i, t in enumerate(odd):
        t = t or ""
        words = [w for w in re.split(r"[ \t-\r]+", t) if w]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
        lines = [line for line in t.split("\n") if re.search(r"[^ \t-\r]", line)]
        row = got[i]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len({*lines}), len(repeated))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row["kept"] == (row["rejected_by"] is None)
    kept = quality_rules.keep_quality(table(spark, odd))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


def test_rule_order_does_not_change_verdicts(spark, texts):
    docs = table(spark, texts)
    one, other = (quality_rules.assess_quality(docs, rules=r) for r in (quality_rules.RULES, quality_rules.RULES[::-1]))
    assert {(r["doc_id"], r["kept"]) for r in one.collect()} == {(r["doc_id"], r["kept"]) for r in other.collect()}


def test_bpe_matches_tokenizers_library(spark, texts, tokenizer_file):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)
    odd = [*texts, "don't I'LL x<|endoftext|>y 12 ½", "ΟΔΟΣ a\x1cb", "ab" * 900]
    with open(tokenizer_file, encoding="utf-8") as f:
        got = {r["doc_id"]: r for r in bpe.encode_texts(table(spark, odd), f.read()).collect()}
    for i, t in enumerate(odd):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids and got[i]["n_tokens"] == len(ids)
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_language_model_counts_tokens_and_prefers_seen_text(spark, texts):
    docs = table(spark, texts)
    model = language_model.train(docs)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, model).collect()}
    counts = collections.Counter(w for t in texts for w in [*(t or "").lower().encode().split(), None])
    assert (model.tokens, model.words) == (sum(counts.values()), len(counts))
    assert got[0]["n_tokens"] == 1 and got[5]["score"] > got[5]["base_score"]
    # Known and unknown words, and a text's end, all have a probability below one.
    small = language_model.train(docs.where("doc_id in (3, 4, 8)"))
    words = ["word", "a", "b", "c", "unknown"]
    pairs = spark.createDataFrame([(i, f"{a} {b}".strip()) for i, (a, b) in enumerate((a, b) for a in ["a", ""] for b in [*words, ""])], "doc_id long, text string")
    score = [r["score"] for r in language_model.score_texts(pairs, small).orderBy("doc_id").collect()]
    first = [r["score"] for r in language_model.score_texts(pairs.where("doc_id >= 6"), small).orderBy("doc_id").collect()]
    assert len(score) == 12 and all(s < 0 for s in first)


def test_empty_tables(spark, tokenizer_file):
    none = table(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    results = [
        repeated_passages.remove_repeated(none),
        near_duplicates.near_duplicate_classes(none),
        decontamination.contamination(none, none.withColumnRenamed("doc_id", "item_id")),
        quality_rules.assess_quality(none),
        bpe.encode_texts(none, definition),
        language_model.score_texts(none, language_model.train(none)),
        toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)),
        quality_model.score_quality(none, quality_model.train_quality(none, labels)),
        secret_scan.SecretScanner(none).findings(none),
        html_text.extract_text(none, keys=("doc_id",), page="text"),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        toxic, good = i % 5 == 0, i % 3 != 0
        words = prose(rng, 60).split()
        if toxic:
            words[rng.randrange(60)] = rng.choice(["idiot", "worthless"])
        if not good:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), int(good), int(toxic)))
    data = spark.createDataFrame([*rows, (600, None, None, None), (601, "", 1, 0)], "doc_id long, text string, quality int, toxic int")
    docs, labels = data.select("doc_id", "text"), data.select("doc_id", "quality", "toxic").where("doc_id % 2 = 0")
    toxic = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    good = {r["doc_id"]: r for r in quality_model.score_quality(docs, quality_model.train_quality(docs, labels)).collect()}
    assert len(toxic) == len(good) == 602
    held_out = [r for r in rows if r[0] % 2]
    assert np.mean([toxic[i]["is_toxic"] == bool(t) for i, _, _, t in held_out]) > 0.97
    assert np.mean([good[i]["predicted"] == q for i, _, q, _ in held_out]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in good.values())


def test_secrets_are_found_and_masked(spark):
    # Credentials, numbers and addresses below are made up for this test.
    rng = random.Random(2)
    rows = []
    for i in range(60):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        card = "".join(rng.choice("0123456789") for _ in range(16))
        tail = [f'token = "{key}"', f"pay {card} now", f"mail a{i}.b@mail{i}.example.com", f"commit {key}"][i % 4]
        rows.append((i, f"{prose(rng, 20)} {tail} {prose(rng, 5)}", key if i % 4 == 0 else None))
    docs = spark.createDataFrame([*rows, (60, None, None), (61, "", None)], "doc_id long, text string, secret string")
    scanner = secret_scan.SecretScanner(docs)
    found = {(r["doc_id"], r["value"]) for r in scanner.findings(docs).where("is_secret").collect()}
    assert found == {(i, s) for i, _, s in rows if s}
    masked = {r["doc_id"]: r["text"] for r in scanner.mask(docs).collect()}
    assert masked == {i: t.replace(s, secret_scan.MASK) if s else t for i, t, s in rows} | {60: None, 61: ""}


def test_every_secret_of_a_word_is_masked(spark):
    # Credentials and addresses below are made up for this test.
    rng = random.Random(4)

    def key():
        return "".join(rng.choice("0123456789abcdef") for _ in range(40))

    known = [(i, f'{prose(rng, 9)} {name} {key()} {prose(rng, 5)}') for i, name in enumerate(["token =", "commit", "password:", "version"] * 15)]
    forms = [
        "AWS_S3_SECRET_KEY={}",
        "https://api.v2.example.com/x?token={}",
        '{{"version":"2.10.44-build.7","token":"{}","password":"{}"}}',
        "A1_FIRST_TOKEN={};B2_OTHER_TOKEN={}",
    ]
    rows = [(100 + i, form, [key() for _ in range(form.count("{}"))]) for i, form in enumerate(forms)]
    docs = spark.createDataFrame([*known, *((i, form.format(*keys)) for i, form, keys in rows)], "doc_id long, text string")
    scanner = secret_scan.SecretScanner(docs)
    found = scanner.findings(docs.where("doc_id >= 100")).collect()
    assert {k for _, _, keys in rows for k in keys} <= {r["value"] for r in found if r["is_secret"]}
    assert "AWS_S3_SECRET_KEY" in {r["value"] for r in found}
    masked = {r["doc_id"]: r["text"] for r in scanner.mask(docs.where("doc_id >= 100")).collect()}
    assert not [k for i, _, keys in rows for k in keys if k in masked[i]]
    assert masked[100] == f"AWS_S3_SECRET_KEY={secret_scan.MASK}"


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Big &amp; small</h1><p><b>One<br>two  three<p>Four</p>
    <script>var t = "</p>";</script><div class="ad">Buy</div></article><section id="comments"><p>Nice!</p></section><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Big & small\n\nOne two three\n\nFour"
    assert [html_text.main_text(p) for p in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]
    body = "".join(f"<p>{'long text ' * 20}{i}</p>" for i in range(3))
    plain = f"<div><ul><li>Home<li>News</ul></div><div class=sidebar><p>{'side ' * 60}</p></div><div>{body}<p>End</p></div><form><p>Mail</p></form>"
    assert html_text.main_text(plain).count("long text") == 60 and "side" not in html_text.main_text(plain)


def test_passage_across_stretches_of_the_index(spark):
    size = decontamination.STRETCH
    item = [f"w{k}" for k in range(12)]
    # Passages that begin before, at and after the place where a new stretch begins.
    texts = [" ".join([f"x{k}" for k in range(size + shift)] + item + ["end"]) for shift in range(-13, 2)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.contamination(table(spark, texts), bench).collect()
    assert len(found) == len(texts) and {(r["n_hit"], r["n_items"]) for r in found} == {(12, 1)}


def test_common_words_are_counted_in_all_texts(spark):
    # Made-up words: the first 300 occur 21 times each, the other 100 only 20 times.
    words = ["q" + "".join("abcdefghij"[int(d)] for d in f"{i:03d}") for i in range(400)]
    texts = table(spark, [w for i, w in enumerate(words) for _ in range(21 if i < 300 else 20)])
    assert sorted(secret_scan.common_words(texts, "text")) == sorted(words[:300])
