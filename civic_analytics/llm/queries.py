"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.llm import chat, decontamination, licenses, packing, quality, repeated_text, resampling, search, secret_scan, simhash, url_rules

#: Whole top-level domains and the languages that are (not) wanted from them.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that reviewers found good and free of insults."""
    return table(spark, data_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is good enough to train on."""
    return quality.classify(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give a benchmark item away, with the share of the item they contain."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string in the documents, and whether it is a secret or a false positive."""
    docs = table(spark, data_dir, "documents")
    dictionary = secret_scan.dictionary_words(docs)
    model = secret_scan.train(secret_scan.example_findings(docs), dictionary)
    return secret_scan.find_secrets(docs, model, dictionary)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    return packing.pack(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_rules.judge(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.recognised(table(spark, data_dir, "documents"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the conversations, repaired and rendered for training."""
    return chat.repair(table(spark, data_dir, "conversations"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a draw of 5 % that favours the likest."""
    drawn = resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in the corpus, and the digest of the rest."""
    kept = repeated_text.without_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
