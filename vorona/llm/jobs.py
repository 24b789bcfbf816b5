"""The operators of this package applied to the whole tables of a folder.

Each job takes (spark, folder of Parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vorona.llm.byte_bpe import decode_documents, encode_documents
from vorona.llm.chat import rotate_perspectives
from vorona.llm.line_dedup import drop_repeated_lines
from vorona.llm.mixing import words_taken
from vorona.llm.near_duplicates import near_duplicates
from vorona.llm.page_text import extract_main_text
from vorona.llm.periodic_runs import collapse_runs
from vorona.llm.perplexity import apply_text_rules
from vorona.llm.quality import fit_quality, score_quality
from vorona.llm.secret_scan import KINDS, PATTERNS, find_secrets, spans_text
from vorona.llm.spelling import spelling_variants
from vorona.llm.url_filter import judge_urls
from vorona.llm.vector_search import top_inner_products


#: Addresses with a fixed verdict: a host with its subdomains, and the start of the path.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped as repeats, and the digest of the kept text."""
    return (drop_repeated_lines(_table(spark, folder, "documents"))
            .select("doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
                    F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")))


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once per participant, that speaker as the assistant."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    return (words_taken(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, the digest of the pattern findings and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(F.encode(spans_text(base), "UTF-8"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: shingles, group and whether it stays; groups share 85 % of three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens and the digests of its ids and of the bytes they decode to."""
    coded = decode_documents(encode_documents(_table(spark, folder, "documents")))
    return coded.select("doc_id", F.floor(F.length("tokens") / 4).alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector id with all other vectors."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word and repetition counts, the base verdict, and the one with perplexity."""
    return (apply_text_rules(_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def _held_out() -> Column:
    """A quarter of all documents, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether its label was held out, its quality score and the verdict."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels").where(~_held_out()))
    return score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its main text and the number of characters in it."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one repeated most often, and digests of all runs and of the text without them."""
    times = F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("order"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("most", F.array_min(times))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
                    F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256")))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Per common word: its count, its near words, and the spelling that it is a variant of."""
    return spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: host and path of its address, the rule that fits it, and whether it may stay."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")
