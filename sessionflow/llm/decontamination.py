"""Test-set passages in training text, found with a positional inverted index.

The index stores the postings of every stretch of a document, sorted by word: each
word's list of places.  A window of an item is looked up from pairs of its rarest words:
a stretch's two lists, shifted by the words' places in the item, are intersected, and
only where both of a pair stand in place are the words around them looked up.  The
result has exact phrases and, as proximity matches, windows with most of their words in
place.

A stretch's lists lie in one row, so places are intersected where they are stored
and never shuffled, however common a word is.  Stretches overlap, so that each window
lies whole in one, and are short, so that a look-up reads few postings.

Everything here is DataFrame expressions.  The index and the small tables made
from it are written to the session's shared folder, so Spark knows their true
sizes when it chooses a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored

PHRASE = 10  # words in a window; a shorter item is one window
NEAR = 8  # words of a window in place that make a proximity match
RARE = PHRASE - NEAR + 2  # of so many words of a near match, two at least are in place
STRETCH = 1000  # words of a document in one row of the index
PLACES = 1024  # a posting is a word's term, a multiple of this, plus its place in the stretch
PAIRS_AT_ONCE = 200_000  # word pairs (up to 250 bytes each) that every executor holds; more are looked up in turn
# Characters between words: ASCII but for letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> Column:
    """Words in order, A-Z in small letters; the first and last entry may be empty."""
    text = F.coalesce(text, F.lit(""))
    # Lowering all letters is faster, and the same for ASCII text; other capitals stay.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower())), SEPARATORS)


def _term(word: Column | str) -> Column:
    return F.xxhash64(word).bitwiseAND(F.lit(-PLACES))


def _count(words: str) -> Column:
    ends = (F.element_at(words, 1) == "").cast("int") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    return (F.size(words) - ends).cast("long")


def item_words(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item``, ``slot`` (from 0) and ``term`` of every test item's words, and its ``n_words``."""
    first = F.when(F.element_at("words", 1) == "", 1).otherwise(0)
    return (
        items.select(F.monotonically_increasing_id().alias("item"), F.col(key).cast("string").alias("item_id"), _words(text).alias("words"))
        .select("item", "item_id", _count("words").alias("n_words"), first.alias("first"), F.posexplode("words").alias("slot", "word"))
        .where("word != ''")
        .select("item", "item_id", "n_words", (F.col("slot") - F.col("first")).alias("slot"), _term("word").alias("term"))
    )


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``key``, ``doc``, ``n_words``, ``start`` and the sorted ``postings`` of
    the stretch that begins at ``start``; every text has one from 0.

    ``doc`` tells texts apart, also those that share a key or have none; rows
    equal in both share it."""

    def stretches(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(STRETCH))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, STRETCH + PHRASE - 1).alias("words")))

    postings = F.sort_array(F.transform("part.words", lambda word, i: _term(word) + i))

    split = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("doc"), _words(text).alias("words"))
    # An array of one value gives that value a name, so that it is computed once.
    parts = F.explode(F.transform(F.array("words"), stretches)[0])
    return split.select("key", "doc", _count("words").alias("n_words"), parts.alias("part")).select(
        "key", "doc", "n_words", "part.start", postings.alias("postings")
    )


def rare_pairs(index: DataFrame, slots: DataFrame) -> DataFrame:
    """Pairs of the ``RARE`` rarest words of every window of the items: ``term1`` and
    ``term2``, which stands ``gap`` words later at ``slot`` of ``item``, and the terms
    ``around`` it, from slot ``first``, that share a window with it.  A window with
    one known word pairs it with itself."""
    terms = slots.select("term").distinct()
    postings = index.select(F.explode("postings").alias("posting")).select(F.col("posting").bitwiseAND(F.lit(-PLACES)).alias("term"))
    rarity = stored(postings.join(terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("places")), "rarity")

    # A window with a word the corpus lacks cannot occur as a whole, but may nearly:
    # its rarest words are taken among those that occur, if they are enough.
    size = F.least("n_words", F.lit(PHRASE))
    starts = slots.where(F.col("slot") <= F.col("n_words") - size).select("item", F.col("slot").alias("start"))
    window = starts.join(slots.join(rarity, "term"), "item").where(F.col("slot").between(F.col("start"), F.col("start") + size - 1))
    of_window = Window.partitionBy("item", "start")
    ranked = window.withColumns({"known": F.count(F.lit(1)).over(of_window), "rank": F.row_number().over(of_window.orderBy("places", "slot"))})
    rare = stored(ranked.where((F.col("rank") <= RARE) & (F.col("known") >= F.least(size, F.lit(NEAR)))), "rare")
    one, other = (rare.select("item", "start", "known", *(F.col(c).alias(f"{c}{n}") for c in ("rank", "slot", "term"))) for n in (1, 2))
    pairs = one.join(other, ["item", "start", "known"]).where("rank1 < rank2 or known = 1")
    pairs = pairs.select("item", "term1", "term2", F.col("slot2").alias("slot"), (F.col("slot2") - F.col("slot1")).alias("gap")).distinct()
    near = Window.partitionBy("item").orderBy("slot").rowsBetween(1 - PHRASE, PHRASE - 1)
    around = slots.select("item", "slot", F.min("slot").over(near).alias("first"), F.collect_list("term").over(near).alias("around"))
    return pairs.join(around, ["item", "slot"])


def find_passages(index: DataFrame, slots: DataFrame) -> DataFrame:
    """Words of items found in place: ``doc``, ``item``, ``item_id``, ``shift``
    (position of the item's first word), ``slot`` and ``n_words`` of the item,
    for every document with two of the ``RARE`` rarest words of a window in place."""
    pairs = stored(rare_pairs(index, slots), "pairs")
    turns = pairs.count() // PAIRS_AT_ONCE + 1
    places = index.select("doc", "start", "postings", F.explode("postings").alias("posting"))
    places = places.withColumn("term1", F.col("posting").bitwiseAND(F.lit(-PLACES))).withColumn("place", (F.col("posting") - F.col("term1")).cast("int"))

    def stands(term: str, place: Column) -> Column:
        return place.between(0, PLACES - 1) & F.array_contains("postings", F.col(term) + place)

    found = None
    for turn in range(turns):
        part = pairs.where(F.pmod(F.xxhash64("term1", "term2", "gap"), F.lit(turns)) == turn)
        both = places.join(F.broadcast(part), "term1").where(stands("term2", F.col("place") + F.col("gap")))
        shift = F.col("place") + F.col("gap") - F.col("slot")
        around = both.select("doc", "start", "postings", "item", shift.alias("shift"), "first", F.posexplode("around").alias("k", "term"))
        in_place = around.where(stands("term", F.col("shift") + F.col("first") + F.col("k")))
        hits = in_place.select("doc", "item", (F.col("start") + F.col("shift")).alias("shift"), (F.col("first") + F.col("k")).alias("slot"))
        found = hits if found is None else found.unionByName(hits)
    # Pairs of one passage, overlapping stretches and repeated rows find the same words.
    found = stored(found.distinct(), "found")
    return found.join(slots.select("item", "item_id", "n_words", "slot"), ["item", "slot"])


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` (words inside an
    exact phrase), ``n_items`` and ``item_ids`` (items with such a phrase),
    ``contaminated`` and ``near_item_ids`` (items with at least a near phrase).

    Null texts have no words.  Items without words are never found; items that
    share an id count once, those without one mark words but are not listed."""
    return _judged(docs, items, key, text, item_key, item_text).drop("_doc")


def _judged(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """As ``contamination``, with the index's ``doc`` as ``_doc``."""
    slots = stored(item_words(items, item_key, item_text), "items")
    index = stored(build_index(docs, key, text), "index")
    matched = find_passages(index, slots)

    passage = Window.partitionBy("doc", "item", "shift").orderBy("slot")
    runs = matched.withColumn("run", F.col("slot") - F.row_number().over(passage)).withColumn(
        "in_place", F.count(F.lit(1)).over(passage.rangeBetween(0, PHRASE - 1))
    )
    size = F.least("n_words", F.lit(PHRASE))
    runs = runs.withColumn("whole", F.count(F.lit(1)).over(Window.partitionBy("doc", "item", "shift", "run")) >= size)
    near = F.col("whole") | (F.col("in_place") >= F.lit(NEAR))
    hits = runs.groupBy("doc").agg(
        F.count_distinct(F.when(F.col("whole"), F.col("shift") + F.col("slot"))).alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("item_id")))).alias("item_ids"),
        F.array_sort(F.collect_set(F.when(near, F.col("item_id")))).alias("near_item_ids"),
    )
    none = F.array().cast("array<string>")
    return index.where("start = 0").join(hits, "doc", "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", none).alias("item_ids"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
        F.col("doc").alias("_doc"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without an exact phrase of an item."""
    hit = stored(_judged(docs, items, key, text).where("contaminated").select("_doc").distinct(), "contaminated")
    return docs.join(hit, F.xxhash64(docs[key], docs[text]) == hit["_doc"], "left_anti")
