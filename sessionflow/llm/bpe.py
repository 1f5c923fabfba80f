"""Byte-pair encoding with a public tokenizer's vocabulary, and decoding.

Reads the JSON file of a lower-casing BPE tokenizer with word-end tokens.  A
word is held as a contiguous array of parts, with the merge rank at each
boundary between them: find the lowest rank, delete that boundary, refresh the
ranks on either side.  Workers keep what they have encoded by word,
up to ``CACHE_WORDS`` words."""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import repeat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_WORDS = 400_000
# Words with more parts than this merge through a heap, which stays fast on runs of any length.
SHORT_WORD = 128
NO_RANK = 1 << 60

# Unicode's White_Space characters.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Control characters that Python splits at although they are not White_Space.
ODD_SEPARATORS = regex.compile("[\x1c-\x1f]")
CHUNK = regex.compile(rf"[^{WHITE_SPACE}]+")
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return [chr(b) if b in shown else chr(256 + k) for b, k in sorted([*zip(sorted(shown), repeat(0)), *((b, k) for k, b in enumerate(hidden))])]


class Codec:
    """Encoder and decoder built from the tokenizer's JSON text."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        self.ids: dict[str, int] = d["model"]["vocab"]
        self.end = d["model"]["end_of_word_suffix"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(d["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.tokens = {v: k for k, v in [*self.ids.items(), *self.special.items()]}
        self._letters = dict(enumerate(byte_letters()))
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self._cache: dict[str, tuple[str, int, str]] = {}

    def merge(self, letters: str) -> list[str]:
        """The tokens of one word, given as byte letters."""
        if len(letters) > SHORT_WORD:
            return self._merge_long(letters + self.end, len(letters))
        # A boundary lies between neighbours in parts; ranks[i] is the rank of joining across boundary i.
        parts = [*letters]
        parts[-1] += self.end
        rank = self.ranks.get
        ranks = [*map(rank, zip(parts, parts[1:]), repeat(NO_RANK))]
        while ranks and (low := min(ranks)) != NO_RANK:
            i = ranks.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_RANK)
        return parts

    def _merge_long(self, word: str, last: int) -> list[str]:
        after = [*range(1, last), len(word)]
        before = [-1, *range(last - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            b = after[a]
            if b < last and (rank := self.ranks.get((word[a:b], word[b : after[b]]))) is not None:
                heapq.heappush(heap, (rank, a, b, after[b]))

        for a in range(last):
            offer(a)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after[a] != b or after[b] != c:
                continue
            after[a], after[b] = c, -1
            if c < last:
                before[c] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
        out, a = [], 0
        while a < last:
            out.append(word[a : after[a]])
            a = after[a]
        return out

    def _encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a text without white space or special tokens."""
        # Lower-cased character by character: a final capital sigma becomes a plain small one.
        plain = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        out: list[int] = []
        for piece in [plain] if plain.isalpha() and plain.isascii() else PIECE.findall(plain):
            letters = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self._letters)
            out += [self.ids[t] for t in self.merge(letters) if t in self.ids]
        return out

    def chunk(self, chunk: str) -> tuple[str, int, str]:
        """Ids as text, their number and the decoded text of a chunk."""
        found = self._cache.get(chunk)
        if found is None:
            ids = self._encode_chunk(chunk)
            found = (" ".join(map(str, ids)), len(ids), self.decode(ids))
            if len(chunk) <= SHORT_WORD:
                if len(self._cache) >= CACHE_WORDS:
                    self._cache.clear()
                self._cache[chunk] = found
        return found

    def parts(self, text: str) -> Iterator[tuple[str, int, str]]:
        """``chunk()`` of every chunk of a text; special tokens are chunks of their own."""
        at = 0
        for m in [*self._special.finditer(text), None]:
            plain = text[at : m.start() if m else None]
            yield from map(self.chunk, CHUNK.findall(plain) if ODD_SEPARATORS.search(plain) else plain.split())
            if m:
                yield str(self.special[m[0]]), 1, m[0]
                at = m.end()

    def encode(self, text: str) -> list[int]:
        return [int(i) for ids, n, _ in self.parts(text) if n for i in ids.split(" ")]

    def decode(self, ids: Iterable[int]) -> str:
        """Token texts joined by spaces, as the tokenizer without a decoder writes them."""
        return " ".join(self.tokens[i] for i in ids if i in self.tokens)


def encode_texts(docs: DataFrame, definition: str, keys: tuple[str, ...] = ("doc_id",), text: str = "text", digests: bool = False) -> DataFrame:
    """One row per document with ``keys``, ``n_tokens`` and the encoding.

    With ``digests`` the encoding is given as SHA-256 values of the ids (decimal,
    joined by spaces) and of the decoded text; else as ``ids`` (array) and
    ``decoded``.  A null text encodes like an empty one: no tokens."""
    n = len(keys)
    source = docs.select(*keys, text)
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file, a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                counts, ids, decoded = [], [], []
                for value in batch.column(n):
                    parts = [p for p in codec.parts(value.as_py() or "") if p[1]]
                    counts.append(sum(p[1] for p in parts))
                    a, b = " ".join([p[0] for p in parts]), " ".join([p[2] for p in parts])
                    if digests:
                        a, b = (hashlib.sha256(x.encode()).hexdigest() for x in (a, b))
                    ids.append(a if digests else [int(x) for x in a.split()])
                    decoded.append(b)
                kinds = [pa.int64(), pa.string() if digests else pa.list_(pa.int32()), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    batch.columns[:n] + [pa.array(v, k) for v, k in zip((counts, ids, decoded), kinds, strict=True)],
                    [*keys, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))],
                )

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:n])
    tail = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return source.mapInArrow(run, f"{head}, n_tokens long, {tail}")
