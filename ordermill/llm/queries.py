"""Queries that run each operator over a full corpus directory with production settings.

Each query returns a report with one row per document, page or chunk, and hashes instead of content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import assign_fold
from ordermill.llm.corpus import Corpus, resolve_tokenizer_file
from ordermill.llm.decontamination import Benchmark
from ordermill.llm.encoder import Encoder
from ordermill.llm.language_id import LanguageModel
from ordermill.llm.lattice import Vocabulary
from ordermill.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from ordermill.llm.quality_rules import NgramModel, QualityRules
from ordermill.llm.rule_ensemble import RuleEnsemble
from ordermill.llm.secret_examples import build_seed_findings
from ordermill.llm.secret_scan import MODEL_KIND, PATTERN_KINDS, SecretScanner
from ordermill.llm.simhash import SimHash
from ordermill.llm.token_files import read_documents, write_tokens
from ordermill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from ordermill.llm.warc import WarcWriter, read_warc
from ordermill.scratch import make_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
STREAM_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_PIECES = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.equal_null(assign_fold("doc_id", num_folds), F.lit(fold))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = SimHash().components(Corpus(spark, data_dir)["documents"])
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    corpus = Corpus(spark, data_dir)
    docs = corpus["documents"].select("doc_id", "text")
    return QualityRules(NgramModel.fit(docs, corpus["labels"])).judge(docs).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark item, and hash the matched item ids."""
    corpus = Corpus(spark, data_dir)
    marked = Benchmark(corpus["benchmark"]).mark(corpus["documents"])
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``target`` and read back the record metadata."""
    pages = Corpus(spark, data_dir)["pages"]
    target = target or make_scratch_path(spark, "archives")
    WarcWriter().write(pages, target)
    records = read_warc(spark, target)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble, holding one of five folds out of training."""
    corpus = Corpus(spark, data_dir)
    held_out = _in_fold(0, 5)
    docs = corpus["documents"]
    scored = RuleEnsemble.fit(docs, corpus["labels"].filter(~held_out)).score(docs)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans found in each document, with a count per pattern."""
    docs = Corpus(spark, data_dir)["documents"]
    scanned = SecretScanner.fit(build_seed_findings(docs)).scan(docs)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(MODEL_KIND)).cast("long").alias("n_model"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting long ones; return chunk positions."""
    docs = Corpus(spark, data_dir)["documents"]
    chunks = tokenize_and_chunk(
        docs, Encoder(resolve_tokenizer_file(PACKING_TOKENIZER))
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained from the rules."""
    pages = Corpus(spark, data_dir)["pages"].select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def stored_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files in ``target`` and read back a summary of each document."""
    docs = Corpus(spark, data_dir)["documents"]
    target = target or make_scratch_path(spark, "tokens")
    write_tokens(docs, target, Encoder(resolve_tokenizer_file(STREAM_TOKENIZER)))
    return (
        read_documents(spark, target)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of three folds out of training."""
    docs = Corpus(spark, data_dir)["documents"]
    held_out = _in_fold(1, 3)
    vocabulary = Vocabulary.from_sentencepiece(resolve_tokenizer_file(LANGUAGE_PIECES))
    predictions = LanguageModel.fit(docs.filter(~held_out), vocabulary).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
