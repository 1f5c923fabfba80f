"""Alignment of two tokenizers against a plain walk over their tokens."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sessionflow.llm.token_alignment import align_tokens, byte_ranges


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken")) as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def letters():
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain(folder, texts):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = letters()
    aligned = []
    for text in texts:
        whole = b" " + (text or "").encode()
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            aligned.append(None)
            continue
        spans = []
        for parts in (bytes_a, bytes_b):
            ends = [0]
            for p in parts:
                ends.append(ends[-1] + len(p))
            spans.append(list(zip(ends, ends[1:])))
        links, j = [], 0
        for i, (start, end) in enumerate(spans[0]):
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(ids_b) and spans[1][k][0] < end:
                links.append((ids_a[i], ids_b[k]))
                k += 1
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[i for i, (_, e) in zip(ids, of) if begin < e <= end] for ids, of in zip((ids_a, ids_b), spans)] for begin, end in zip([0, *shared], shared)]
        aligned.append((len(ids_a), len(ids_b), links, groups))
    documents = Counter(pair for x in aligned if x for pair in set(x[2]))
    highest = {}
    for (i, _), n in documents.items():
        highest[i] = max(n, highest.get(i, 0))
    for x in aligned:
        if x is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, links, groups = x
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (n_a, n_b, len(groups), len(links), sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links), text)


@pytest.mark.parametrize("range_bytes, pairs_at_once", [(1 << 16, 10**6), (16, 50)])
def test_alignment_equals_a_plain_walk(spark, folder, files, range_bytes, pairs_at_once):
    rng = random.Random(4)
    words = ["retion", "Onble", "eröieber", "привет", "мир", "don't", "x1", "12345", "中文测试", "(a)", "é́", "\xa0", "  ", "\t\n", "<s>", "<|endoftext|>", "z" * 70]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    long = " ".join(rng.choice(words[:8]) for _ in range(1500))
    texts += [None, "", " ", "a▁b", long + " a▁b " + long, long, long, "same text here", "same text here", "\x00", "y" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *files, range_bytes=range_bytes, pairs_at_once=pairs_at_once).collect()}
    assert [got[i] for i in range(len(texts))] == [*plain(folder, texts)]


def test_ranges_cover_a_text_and_empty_tables_work(spark, files):
    text = (" some words of a text" * 40).encode()
    cuts = [*byte_ranges(text, 50)]
    assert len(cuts) > 10 and cuts[0][0] == 0 and cuts[-1][1] == len(text)
    assert all(x[1] == y[0] for x, y in zip(cuts, cuts[1:]))
    assert all(start <= begin and start + len(part) >= end and text[start:].startswith(part) for begin, end, start, part in cuts)
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
