"""Secrets in documents: key-like strings, judged by a random forest.

Every run of 16 or more key characters is a candidate, and so is every value assigned to a secret's
name, whatever its length and signs. Most are no secrets but words, checksums, identifiers, card or
version numbers. A random forest trained on labelled findings tells
them apart by length, changes between kinds of characters, coverage by dictionary words, path and
neighbouring words. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.selection import free_name
from civic_analytics.sources.sinks import staged

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
REDACTED = "[secret removed]"
#: An assignment to a secret's name up to the value, and the value itself, which ends the text in hand or is quoted.
#: A name is tried once per word, at its first character, so that long words take no more than one look.
NAMED = r"secret|token|passw|pwd|api[\w.\-]?key|access[\w.\-]?key|private[\w.\-]?key|credential|authorization"
NAME = r"(?i)(?:(?<![\w.\-])(?=[\w.\-]*?(?:" + NAMED + r"))[\w.\-]++|(?:api|access|private)[^\w.\-]key[\w.\-]*+)"
ASSIGNMENT = NAME + r"[\"'`\]]*+\s*+[:=]{1,2}+>?+\s*+(?:(?:bearer|basic)\s++)?+[\"'`]?+"
ASSIGNED = ASSIGNMENT + r"((?<=\")[^\s\"]+|(?<=')[^\s']+|(?<=`)[^\s`]+|(?<![\"'`])\S*[^\s,;\"'`](?=[,;\"'`]*$))(?=\S*$)"
#: Documents from which labelled examples are made, and words in the dictionary.
EXAMPLE_DOCUMENTS = 500
DICTIONARY_WORDS = 150
#: Words that announce a secret, and words that announce a harmless string of the same looks.
SECRET_WORDS = r"(?i)secret|token|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth"
HARMLESS_WORDS = r"(?i)commit|sha\d*\b|md5|checksum|digest|hash|etag|uuid|guid|revision|build|version|\bid\b"
EXAMPLE_PATHS = r"(?i)(^|[/._-])(tests?|fixtures?|examples?|samples?|docs?|mocks?)([/._-]|$)"
FEATURES = ("size", "digits", "capitals", "changes", "variety", "hexadecimal", "separators", "signs", "vowels", "dictionary", "secret_words", "harmless_words", "example_path")


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` (value, before, after, path) with the model's feature columns; NULL counts as empty."""
    value = F.coalesce("value", F.lit("-"))
    near = F.concat_ws(" ", "before", "after")
    known = "|".join(dictionary) or "(?!)"
    flag = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    return findings.withColumns(
        {
            "size": F.length(value).cast("double"),
            "digits": _share(value, "[0-9]"),
            "capitals": _share(value, "[A-Z]"),
            "changes": _share(value, "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
            "hexadecimal": flag(value, "^([0-9a-f]+|[0-9A-F]+)$"),
            "separators": _share(value, "[-_/]"),
            "signs": _share(value, r"[^A-Za-z0-9+/_=\-]"),
            "vowels": _share(value, "(?i)[aeiou]"),
            "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / F.length(value),
            "secret_words": flag(near, SECRET_WORDS),
            "harmless_words": flag(near, HARMLESS_WORDS),
            "example_path": flag(F.col("path"), EXAMPLE_PATHS),
        }
    )


def _example_documents(docs: DataFrame, text_col: str) -> DataFrame:
    """(seed, words) of a bounded choice of different texts, the same on every run.

    Texts with the smallest hashes are taken. Only a share of all hashes that holds about four times
    as many texts as needed is sorted, so that no task gets more from a larger corpus.
    """
    share = min(1.0, 4 * EXAMPLE_DOCUMENTS / max(1, docs.count()))
    hashed = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("seed"))
    chosen = hashed.where(F.col("text").isNotNull() & (F.col("seed") <= int(-(2**63) + share * (2**64 - 2**12))))
    return chosen.groupBy("seed").agg(F.min("text").alias("text")).orderBy("seed").limit(EXAMPLE_DOCUMENTS).select("seed", F.split("text", r"\s+").alias("words"))


def dictionary_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words of three or more letters in all texts, longest first."""
    words = docs.select(F.explode(F.split(F.lower(text_col), r"\s+")).alias("w")).where(r"w RLIKE '^[a-z]{3,}$'")
    found = [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect()]
    return sorted(found, key=lambda w: (-len(w), w))


def example_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled findings (value, before, after, path, is_secret) to start from when none were reviewed yet.

    Digests of document texts stand in for keys, since both look random, and the documents' words
    surround them. Their setting decides the label: an assignment to a secret's name makes a secret,
    a checksum's or identifier's name or a test folder doesn't.
    """
    base = _example_documents(docs, text_col).withColumns(
        {
            "w1": F.coalesce(F.element_at("words", F.least(F.size("words"), F.lit(3))), F.lit("")),
            "w2": F.coalesce(F.element_at("words", -1), F.lit("")),
            "plain": F.array_join(F.slice(F.filter("words", lambda w: w.rlike("^[A-Za-z]+$")), 1, 4), "-"),
            "hex": F.sha1(F.concat(F.col("seed").cast("string"), F.lit("a"))),
            "b64": F.translate(F.base64(F.unhex(F.sha2(F.col("seed").cast("string"), 256))), "\r\n", ""),
        }
    )
    digits = F.translate("hex", "abcdef", "123456")
    mixed = F.concat(F.lit("AKIA"), F.upper(F.substring(F.regexp_replace("b64", "[^A-Za-z0-9]", ""), 1, 16)))
    uuid = F.regexp_replace(F.substring("hex", 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    random = [F.col("hex"), F.substring("hex", 1, 32), F.col("b64"), F.substring("b64", 5, 24), mixed]
    secret_names = ["token =", "api_key:", "password =", "client secret", "Authorization: Bearer", "access_key ="]
    harmless_names = ["commit", "sha256", "checksum:", "etag", "uuid", "id =", "build"]
    rows = []

    def add(value: Column, name: str, path: str, is_secret: bool) -> None:
        before = F.concat_ws(" ", "w1", F.lit(name))
        rows.append(F.struct(value.alias("value"), before.alias("before"), F.col("w2").alias("after"), F.lit(path).alias("path"), F.lit(float(is_secret)).alias("is_secret")))

    for i, value in enumerate(random):
        for j in range(2):
            add(value, secret_names[(2 * i + j) % len(secret_names)], "src/settings", True)
            add(value, harmless_names[(2 * i + j) % len(harmless_names)], "src/settings", False)
        add(value, secret_names[i], "tests/fixtures/settings", False)
    add(F.col("b64"), "", "src/settings", True)
    add(mixed, "", "src/settings", True)
    for value in (F.substring(digits, 1, 16), F.substring(digits, 1, 20), uuid, F.concat("plain", F.lit("-2024")), F.concat(F.lit("part1-"), "plain")):
        add(value, "", "src/settings", False)
        add(value, "see", "src/settings", False)
    for value in (F.concat("plain", F.lit("-1")), F.lit("xxxxxxxxxxxxxxxxxxx1"), F.lit("0000000000000000000000")):
        add(value, "token =", "src/settings", False)
    letters = F.regexp_replace("b64", "[^A-Za-z]", "")
    signed = F.concat(F.substring("b64", 3, 4), F.lit("&"), F.substring("b64", 9, 3), F.lit("!"))
    for value in (F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), F.lower(F.substring(letters, 1, 16)), F.substring("b64", 7, 8), signed):
        for name in ("password =", "api_key:"):
            add(value, name, "src/settings", True)
        add(value, "token =", "tests/fixtures/settings", False)
    add(F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), "", "src/settings", True)
    word = F.lower(F.substring_index("plain", "-", 1))
    # fixed words stand for those that the dictionary lacks
    for value in (word, F.lower("w2"), *map(F.lit, ("${PASSWORD}", "<your-password>", "None", "required", "string", "incorrect", "characters"))):
        add(value, "password:", "src/settings", False)
    joined = [F.translate("plain", "-", sign) for sign in ("-", "_", "/", "")]
    for value in (*joined, *map(F.lit, ("internationalization", "configurationManager", "responsibilities", "requestedinformation"))):
        add(value, "", "src/settings", False)
    return base.select(F.inline(F.array(*rows))).where((F.length("value") >= 16) | (F.length("value") > 0) & F.col("before").rlike(ASSIGNMENT + "$"))


def train(findings: DataFrame, dictionary: list[str]) -> PipelineModel:
    """A random forest fitted to labelled findings (value, before, after, path, is_secret as 0 or 1)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=30, maxDepth=8, seed=7)
    rows = assembler.transform(features(findings, dictionary)).select("features", "is_secret")
    return PipelineModel([assembler, forest.fit(staged(rows))])


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """(doc_id, word, value, before, after, path): each candidate with the words around it."""
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    text = F.col(text_col).cast("string")
    named = text.rlike(ASSIGNMENT)
    rows = docs.where(named | text.rlike(r"[A-Za-z0-9+/_\-]{16}")).select(F.col(id_col).alias("doc_id"), path.alias("path"), named.alias("named"), F.split(text, r"\s+").alias("words"))
    # a name, its sign and its value may be up to four words: "authorization : bearer value"
    context = lambda i: F.concat_ws(" ", *[F.get("words", i - back) for back in (3, 2, 1, 0)])
    is_place = lambda w, i: (F.length(w) >= 16) & w.rlike(CANDIDATE) | F.col("named") & context(i).rlike(ASSIGNED)
    places = F.filter(F.transform("words", lambda w, i: F.when(is_place(w, i), i)), lambda i: i.isNotNull())
    rows = rows.select("doc_id", "path", "named", "words", F.explode(places).alias("word"))
    at = lambda offset: F.get("words", F.col("word") + offset)
    assigned = F.when(F.col("named"), F.regexp_extract_all(context(F.col("word")), F.lit(ASSIGNED), 1)).otherwise(F.array().cast("array<string>"))
    rows = rows.select("doc_id", "path", "word", at(0).alias("own"), F.concat_ws(" ", at(-3), at(-2), at(-1)).alias("left"), at(1).alias("after"), assigned.alias("assigned"))
    runs = F.filter(F.regexp_extract_all("own", F.lit(CANDIDATE), 0), lambda run: ~F.exists("assigned", lambda value: F.contains(value, run)))
    rows = rows.select("doc_id", "path", "word", "own", "left", "after", F.explode(F.concat("assigned", runs)).alias("value"))
    return rows.select("doc_id", "word", "value", F.concat_ws(" ", "left", F.expr("substring_index(own, value, 1)")).alias("before"), "after", "path")


def find_secrets(docs: DataFrame, model: PipelineModel, dictionary: list[str], id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """(id, word, value, before, is_secret) of every candidate; ``word`` counts a text's words from 0.

    NULL and empty texts have none. Rows that repeat an id are scanned each for itself.
    """
    judged = model.transform(features(candidates(docs, id_col, text_col, path_col), dictionary))
    return judged.select(F.col("doc_id").alias(id_col), "word", "value", "before", (F.col("prediction") == 1).alias("is_secret"))


def redact(docs: DataFrame, model: PipelineModel, dictionary: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by a fixed mark; other texts and all columns stay as they are.

    Rows without an id stay unchanged, since their findings can't be told apart.
    """
    found = find_secrets(docs, model, dictionary, id_col, text_col).where("is_secret")
    key, secrets = free_name(docs, "found_in"), free_name(docs, "secrets")
    found = found.groupBy(F.col(id_col).alias(key)).agg(F.sort_array(F.collect_set("value"), asc=False).alias(secrets))
    # a short secret may be part of other words, so it is removed only where a value is assigned
    short = lambda secret: F.concat(F.lit("(" + ASSIGNMENT + ")"), F.regexp_replace(secret, r"([^\p{L}\p{N}])", r"\\$1"), F.lit(r"(?![\p{L}\p{N}])"))
    remove = lambda text, secret: F.when(F.length(secret) >= 16, F.replace(text, secret, F.lit(REDACTED))).otherwise(F.regexp_replace(text, short(secret), F.lit("$1" + REDACTED)))
    clean = F.aggregate(secrets, F.col(text_col), remove)
    # documents with secrets grow with the corpus, so they are merged and never broadcast
    return docs.join(found.hint("merge"), docs[id_col] == found[key], "left").withColumn(text_col, F.when(F.col(secrets).isNull(), F.col(text_col)).otherwise(clean)).select(*docs.columns)
