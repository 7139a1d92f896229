"""Ready-made jobs over the corpus tables, each (spark, data_folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.llm.bpe import decode_ids, encode_texts, rank_file, shared_ranks
from tablesift.llm.decontamination import find_leaks
from tablesift.llm.language import identify_languages, train_language_model
from tablesift.llm.main_text import extract_main_text
from tablesift.llm.near_duplicates import near_duplicate_groups
from tablesift.llm.quality import fails, quality_ledger
from tablesift.llm.repeated_spans import without_repeats
from tablesift.llm.resampling import resample
from tablesift.llm.search import best_documents
from tablesift.llm.token_counts import count_section_tokens
from tablesift.llm.toxicity import held_out, score_toxicity, train_toxicity_model
from tablesift.llm.url_filter import judge_urls
from tablesift.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.3
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes
    that they decode to."""
    ranks = shared_ranks(spark, rank_file(RANKS))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks).drop("text")
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the web policy."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("web-1")).alias("kept"), "n_stutters",
        "failures")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped at 85 % similarity of three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"),
                                 shingle_words=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the aligned share of the item."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    lines = F.split(F.coalesce("text", F.lit("")), "(?<=\n)")
    return count_section_tokens(read_table(spark, data_dir, "documents"),
                                shared_ranks(spark, rank_file(RANKS)), lines)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen a quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), parts=4, part=2)
    labels = read_table(spark, data_dir, "labels").where(~apart)
    scores = score_toxicity(docs.select("doc_id", "text"), train_toxicity_model(docs, labels),
                            score_column="score")
    return scores.select("doc_id", apart.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by a model that has not seen a third of them."""
    docs = read_table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), parts=3, part=1)
    found = identify_languages(docs, train_language_model(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, by rule or by its path template."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"), k=20)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark."""
    return resample(read_table(spark, data_dir, "documents"),
                    read_table(spark, data_dir, "benchmark"))
