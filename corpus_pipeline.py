"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory containing the labels and benchmark tables. Every stage except
the last preserves its input columns, including any extra ones. See each stage's operator for how
it handles null, empty and duplicate rows. All stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import Corpus, configure_for_texts, resolve_tokenizer_file
from ordermill.llm.decontamination import Benchmark
from ordermill.llm.encoder import Encoder
from ordermill.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from ordermill.llm.quality_rules import NgramModel, QualityRules
from ordermill.llm.queries import PACKING_TOKENIZER
from ordermill.llm.secret_examples import build_seed_findings
from ordermill.llm.secret_scan import SecretScanner
from ordermill.llm.simhash import SimHash
from ordermill.scratch import make_scratch_path, working_space
from ordermill.session import build_session
from ordermill.sinks.split import write_report


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or similar to those labelled low quality."""
    corpus = Corpus(spark, sf_dir)
    return QualityRules(NgramModel.fit(corpus["documents"], corpus["labels"])).keep(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster (4-word shingles, linked at Hamming distance <= 4)."""
    configure_for_texts(spark)
    return SimHash(shingle_words=4, max_distance=4).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return Benchmark(Corpus(spark, sf_dir)["benchmark"]).remove_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if the column exists."""
    configure_for_texts(spark)
    redacted_df = SecretScanner.fit(build_seed_findings(docs)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids`` and position in a 2,048-token sequence."""
    configure_for_texts(spark)
    packed_df = assign_chunks_to_sequences(
        tokenize_and_chunk(docs, Encoder(resolve_tokenizer_file(PACKING_TOKENIZER)))
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the stages on the corpus documents, each reading the previous stage's written output.

    Outputs are written to ``<target>/<stage name>``. ``target`` defaults to a scratch directory.
    """
    docs = Corpus(spark, sf_dir)["documents"]
    target = target or make_scratch_path(spark, "corpus")
    for stage_name, stage in STAGES:
        with working_space(spark):
            docs = write_report(stage(spark, docs, sf_dir), f"{target}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("--data", required=True, help="folder with the corpus's tables")
    parser.add_argument(
        "--target", required=True, help="new folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.target)
