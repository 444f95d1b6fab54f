"""Corpus queries over a directory of tables: `documents`, `labels` and `pages`, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from blotter.llm import mixing, packing, warc
from blotter.llm.boilerplate import remove_boilerplate
from blotter.llm.jaccard_join import find_similarity_groups
from blotter.llm.language import identify_languages, train_language_model
from blotter.llm.quality_model import score_quality, train_quality_model
from blotter.llm.quality_rules import apply_quality_rules, learn_references
from blotter.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets, listed
from blotter.llm.tokens import tokenizer_path
from blotter.snapshot import SNAPSHOT_TIME
from blotter.storage.scratch import new_scratch_folder, get_shared_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
GOOD_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rotating_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> dict[str | None, float]:
    """Assign `weights` round-robin to the sources, sorted by name."""
    return dict(zip(mixing.source_names(docs), cycle(weights), strict=False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labeled good. A fifth of them are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int")
    scored_df = score_quality(docs, train_quality_model(docs, labels))
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 1% of the documents from the same source."""
    return remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched secrets, plus the spans of all findings."""

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(
            listed(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        listed(col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to seekable WARC archives, read them back through the index, and return record metadata."""
    with get_shared_folder(spark).temporary("crawl") as crawl_dir:
        raw_archives = warc.write_archives(
            read_table(spark, data_dir, "pages"), crawl_dir.uri(), SNAPSHOT_TIME
        )
        seekable_archives = warc.normalize_archives(
            raw_archives, new_scratch_folder(spark, "archives").uri()
        )
    if failed_archive := seekable_archives.filter("error IS NOT NULL").first():
        raise OSError(f"{failed_archive.source}: {failed_archive.error}")
    records = warc.resolve_revisits(
        warc.read_records(warc.read_index(seekable_archives)),
        payload_bytes=length("payload").cast("bigint"),
        payload_digest=sha2("payload", 256),
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    packed_df = packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_similarity_groups(docs, width=3, threshold=0.9).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs, rotating_weights(docs))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        mixing.words_taken().alias("taken"),
        "source",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, distances to the nearest language, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs.select("doc_id", "text"), learn_references(docs)
    ).drop("text")


def _fold_id(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing `doc_id`. Null ids get -1."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(-1))
