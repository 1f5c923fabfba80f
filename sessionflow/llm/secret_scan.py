"""Credentials in text: candidates by pattern, false positives by random forest.

A candidate is a long run of key-like characters with a digit.  A random forest
judges it by its length, the changes between kinds of character, how much of it
is made of common words, the path of its document and the words around it.  The
forest is trained with Spark ML on labelled findings and then written out as one
SQL expression, so scoring and removal are plain DataFrame expressions inside
each document's row: nothing is shuffled, and no text leaves the JVM."""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_CHARS = "[A-Za-z0-9+/_.@-]"
# Closing "=" belong to a key, but not those between a name and its value.
CANDIDATE = rf"(?<!{KEY_CHARS})(?=[A-Za-z+/_.@-]*[0-9]){KEY_CHARS}{{12,}}+(?:={{1,2}}(?!=|{KEY_CHARS}))?"
UP_TO_CANDIDATE = rf"(?s)\G.*?{CANDIDATE}"
WORDS_BEFORE = 3  # words, and candidates of the same word, before a candidate that count as its neighbours
# What stands before the last named field of a word, as in JSON and in the query of a URL.
EARLIER_FIELDS = r"(?s)^.*[,;&?{](?=[^,;&?{]*[=:])"
DICTIONARY_WORDS = 300
TREES, DEPTH = 20, 5
MASK = "[SECRET]"

SECRET_NAME = r"(?i)(token|secret|passw|passphrase|pwd|api_?-?key|access_?-?key|private_?-?key|credential|auth|bearer)"
HARMLESS_NAME = r"(?i)(sha\d*|md5|commit|checksum|digest|uuid|example|sample|dummy|placeholder|isbn|phone|version)"
ASSIGNMENT = r"[=:]>?\s*[\"'`]?$"
PRACTICE_PATH = r"(?i)(test|spec|example|sample|fixture|mock|docs?/)"
# Formats that are secrets wherever they stand: keys of clouds, code hosts, chats and payment services.
KNOWN_SECRET = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})$"
# Formats that never are: numbers, mail addresses, hosts, UUIDs.
KNOWN_HARMLESS = r"^([\d.+/-]+|[^@]*@.*|([\w-]+\.)+[a-z]{2,}(/.*)?|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"


def _features(value: Column, before: Column, path: Column, dictionary: list[str]) -> dict[str, Column]:
    """What the forest sees of a candidate, as numbers."""
    length = F.length(value).cast("double")
    known = F.regexp_replace(F.lower(value), "|".join(map(re.escape, dictionary)) or "^$", "")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def flag(condition: Column) -> Column:
        return condition.cast("double")

    return {
        "length": length,
        "letter_digit_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "punctuation": share("[+/_.@-]"),
        "digits": share("[0-9]"),
        "dictionary_cover": 1 - F.length(known) / length,
        "practice_path": flag(F.coalesce(path.rlike(PRACTICE_PATH), F.lit(False))),
        "secret_name": flag(before.rlike(SECRET_NAME)),
        "harmless_name": flag(before.rlike(HARMLESS_NAME)),
        "assignment": flag(before.rlike(ASSIGNMENT)),
    }


def with_candidates(docs: DataFrame, text: str, path: str | None, dictionary: list[str], name: str) -> DataFrame:
    """``docs`` with the array ``name`` of candidates: ``value``, ``place`` (number
    of its word, from 1), the text ``before`` it and its ``features``.  A word
    may hold several, as in compact JSON."""
    content, words = F.col(text), f"{name}_words"
    likely = content.rlike("[0-9]") & content.rlike(CANDIDATE)
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")

    def parted(c: Column) -> Column:
        """A word in parts that end with a candidate each."""
        before = F.concat_ws(" ", *(c[str(k)] for k in range(WORDS_BEFORE, 0, -1)))
        parts = F.regexp_extract_all(c[words], F.lit(UP_TO_CANDIDATE), F.lit(0))
        return F.struct(c[str(WORDS_BEFORE + 1)].alias("place"), before.alias("before"), parts.alias("parts"))

    def found(c: Column) -> Column:
        def one(p: Column) -> Column:
            value = F.regexp_extract(p["part"], CANDIDATE, 0)
            same_word = F.concat(*(p[f"part{k}"] for k in range(WORDS_BEFORE, 0, -1)), F.left(p["part"], F.length(p["part"]) - F.length(value)))
            before = F.concat_ws(" ", c["before"], F.regexp_replace(same_word, EARLIER_FIELDS, ""))
            return F.struct(value.alias("value"), c["place"].alias("place"), before.alias("before"))

        shifted = [F.slice(F.concat(F.array_repeat(F.lit(""), k), c["parts"]), 1, F.size(c["parts"])) for k in range(1, WORDS_BEFORE + 1)]
        names = ["part", *(f"part{k}" for k in range(1, WORDS_BEFORE + 1))]
        kind = "array<struct<" + ",".join(f"{n}:string" for n in names) + ">>"
        return F.transform(F.arrays_zip(c["parts"], *shifted).cast(kind), one)

    def described(c: Column) -> Column:
        features = _features(c["value"], c["before"], where, dictionary)
        return F.struct(c["value"].alias("value"), c["place"].alias("place"), c["before"].alias("before"), F.struct(*(v.alias(k) for k, v in features.items())).alias("features"))

    split = docs.withColumn(words, F.when(likely, F.split(content, r"\s+")))
    # Each word beside the words before it and its number, so that no step looks words up by number.
    earlier = [F.concat(F.array_repeat(F.lit(""), k), words) for k in range(1, WORDS_BEFORE + 1)]
    beside = F.arrays_zip(words, *earlier, F.sequence(F.lit(1), F.size(words)))
    chosen = F.filter(beside, lambda c: F.coalesce(c[words].rlike(CANDIDATE), F.lit(False)))
    listed = split.withColumn(name, F.when(F.col(words).isNotNull(), F.flatten(F.transform(F.transform(chosen, parted), found))))
    return listed.withColumn(name, F.transform(name, described)).drop(words)


def weak_label(finding: Column) -> Column:
    """1 or 0 where a finding's format or the name it is assigned to tells what
    it is, else null: labels for training when nobody has reviewed findings."""
    value, before = finding["value"], finding["before"]
    named = before.rlike(SECRET_NAME) & before.rlike(ASSIGNMENT) & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.length(value) >= 16)
    return F.when(value.rlike(KNOWN_SECRET), 1).when(value.rlike(KNOWN_HARMLESS), 0).when(before.rlike(HARMLESS_NAME), 0).when(named, 1)


def common_words(docs: DataFrame, text: str) -> list[str]:
    """The ``DICTIONARY_WORDS`` most frequent words of four letters and more in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return sorted((r["word"] for r in top.collect()), key=lambda w: (-len(w), w))


class Forest:
    """A random forest as a column expression over a finding's ``features``."""

    def __init__(self, labelled: DataFrame):
        """``labelled`` has the columns ``features`` and ``label`` (0 or 1)."""
        names = labelled.schema["features"].dataType.names
        rows = labelled.select("features.*", F.col("label").cast("double").alias("label"))
        self.names, self.trees = names, []
        share = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        self.constant = None if len(share) == 2 else max(share, default=0.0)
        if self.constant is None:
            vectors = VectorAssembler(inputCols=names, outputCol="vector").transform(rows)
            model = RandomForestClassifier(featuresCol="vector", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(vectors)
            lines = [line.strip() for line in model.toDebugString.splitlines()[1:]]
            for start in (i for i, line in enumerate(lines) if line.startswith("Tree ")):
                self.trees.append(self._tree(iter(lines[start + 1 :])))

    def _tree(self, lines) -> float | tuple:
        line = next(lines)
        if line.startswith("Predict:"):
            return float(line.split(":")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = self._tree(lines)
        next(lines)  # the matching Else
        return self.names[int(feature)], float(limit), low, self._tree(lines)

    def score(self, features: Column) -> Column:
        """Share of the trees that call the finding a secret."""

        def vote(tree: float | tuple) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            name, limit, low, high = tree
            return vote(low) if low == high else F.when(features[name] <= limit, vote(low)).otherwise(vote(high))

        if self.constant is not None:
            return F.lit(self.constant)
        return sum((vote(t) for t in self.trees[1:]), vote(self.trees[0])) / float(len(self.trees))


class SecretScanner:
    """Dictionary and forest, trained once for a corpus.

    ``findings`` may hold reviewed findings (``value``, ``label``); without them,
    findings whose format or name tells what they are serve as labelled ones."""

    def __init__(self, docs: DataFrame, text: str = "text", path: str | None = None, findings: DataFrame | None = None):
        self.text, self.path = text, path
        self.dictionary = common_words(docs, text)
        found = with_candidates(docs.select(text, *([path] if path else [])), text, path, self.dictionary, "_found")
        found = found.select(F.explode("_found").alias("finding"))
        label = weak_label(F.col("finding")).alias("label")
        if findings is not None:
            reviewed = findings.select(F.col("value").alias("_value"), "label").distinct()
            found, label = found.join(reviewed, F.col("finding.value") == F.col("_value")), F.col("label")
        labelled = found.select("finding.features", "finding.value", label).where("label is not null")
        self.forest = Forest(labelled.orderBy(F.xxhash64("value"), "value").checkpoint())

    def _scored(self, docs: DataFrame) -> DataFrame:
        listed = with_candidates(docs, self.text, self.path, self.dictionary, "_found")
        return listed.withColumn(
            "_found",
            F.transform("_found", lambda c: F.struct(c["value"].alias("value"), c["place"].alias("place"), self.forest.score(c["features"]).alias("score"))),
        )

    def findings(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """One row per candidate: ``key``, ``place`` (number of its word, from 1),
        ``value``, ``score`` (0 to 1) and ``is_secret``.  Null texts have none."""
        columns = dict.fromkeys([key, self.text, *([self.path] if self.path else [])])
        found = self._scored(docs.select(*columns)).select(key, F.explode("_found").alias("finding"))
        return found.select(key, "finding.place", "finding.value", "finding.score", (F.col("finding.score") >= 0.5).alias("is_secret"))

    def mask(self, docs: DataFrame) -> DataFrame:
        """``docs`` with every secret in the text replaced by ``MASK``; all rows
        and other columns stay as they are."""
        secrets = F.transform(F.filter("_found", lambda c: c["score"] >= 0.5), lambda c: c["value"])
        # Longer ones first: one may be part of another.
        longest_first = F.array_sort(F.array_distinct(secrets), lambda a, b: F.length(b) - F.length(a))
        masked = F.aggregate(longest_first, F.col(self.text), lambda text, value: F.replace(text, value, F.lit(MASK)))
        return self._scored(docs).withColumn(self.text, F.coalesce(masked, self.text)).select(docs.columns)
