"""One job per corpus operator over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm.class_model import score_texts
from admitflow.llm.common import documents, fraction_of
from admitflow.llm.decision_list import learn_decision_list
from admitflow.llm.fair_mixing import mix_sources
from admitflow.llm.hash_sharding import shard_documents
from admitflow.llm.importance_resampling import resample
from admitflow.llm.latent_search import find_benchmark_passages
from admitflow.llm.license_join import find_licenses
from admitflow.llm.merkle_manifest import check_witnesses, leaf_digest, merkle_manifest
from admitflow.llm.personal_data import PATTERN_KINDS, find_personal_data
from admitflow.llm.phrase_parsing import remove_repeated_strings
from admitflow.llm.reference_factors import remove_repeated_passages
from admitflow.llm.rule_ensemble import fit_rules
from admitflow.llm.simhash import near_duplicate_groups
from admitflow.llm.text_statistics import let, statistics

# Texts with at least this probability of being good are kept.
GOOD_SCORE = 0.3


def _removed() -> Column:
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of 200 bytes or more, runs removed, digest of the rest."""
    return remove_repeated_strings(documents(spark, tables_dir)).select(
        "doc_id",
        F.col("n_symbols").alias("n_bytes"),
        _removed().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 35 words or more, digest of the rest."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id",
        F.col("n_symbols").alias("n_words"),
        _removed().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document id of its near-duplicate group."""
    return near_duplicate_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def language_model_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: log10 probability under a class-based model learnt from nine tenths of the documents."""
    fold = fraction_of("doc_id", 10)
    scores = score_texts(documents(spark, tables_dir), fold != 0)
    return scores.select("doc_id", (fold == 0).alias("held_out"), *scores.columns[1:])


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in a document, exactly or reworded, with how much of it was found."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_benchmark_passages(documents(spark, tables_dir).select("doc_id", "text"), benchmark)
    return found.select("doc.doc_id", F.explode("matches").alias("m")).select("doc_id", F.col("m.item").alias("item_id"), "m.*").drop("item")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that it is of good quality, by rules learnt from four fifths of the labels."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = fraction_of("doc_id", 5) == 0
    model = fit_rules(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, and whether fixed limits and learnt rules keep it."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    rules = learn_decision_list(docs, labels)

    def verdict(s: Column) -> Column:
        failed = (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])
        return F.struct(
            *[s[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            (~failed & rules.rejected_by(s).isNull()).alias("kept"),
            rules.rejected_by(s).alias("rule"),
        )

    return docs.select("doc_id", let(statistics(F.col("text")), verdict).alias("v")).select("doc_id", "v.*")


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where licence phrases stand and which licence notices its lines hold."""
    return find_licenses(documents(spark, tables_dir))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a training order that gives each source its target share all along."""
    sizes = documents(spark, tables_dir).select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mix_sources(sizes, size=F.col("n_bytes")).select("doc.*", "source_block", "slot")


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, none larger than 64 MB."""
    sizes = documents(spark, tables_dir).select("doc_id", F.octet_length("text").alias("n_bytes"))
    return shard_documents(sizes, size=F.col("n_bytes")).select("doc.*", "shard")


def importance_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank among the tenth drawn by it."""
    return resample(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def manifest_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest, its proof of being in the manifest, and whether the proof holds for what is seen.

    To show that the proofs tell changed rows from true ones, about every seventh document is checked with a
    character count that is one too high.
    """
    docs = documents(spark, tables_dir)

    def digest(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    seen = F.when(changed, digest(F.col("n_chars") + 1)).otherwise(digest(F.col("n_chars")))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), seen.alias("seen"))
    checked = check_witnesses(merkle_manifest(leaves, "leaf", "lang", "doc_id"), "seen")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", verified)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data of fixed form, counted by kind, and all spans with those that the tagger adds."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("matched", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(documents(spark, tables_dir)).select(
        "doc_id", *[count(kind) for kind in PATTERN_KINDS], F.sha2(listed("matched"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
