"""Five-stage pipeline, built on `blotter.llm`, that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns. The first stage drops null texts; later stages treat them as empty. Any stage can be run
independently, so each one configures the session to read documents in small batches.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from blotter.llm.boilerplate import remove_boilerplate_without_counts
from blotter.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from blotter.llm.language import filter_identified_languages, train_language_model
from blotter.llm.memory import use_small_batches
from blotter.llm.mixing import materialize_mix, plan_mix
from blotter.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from blotter.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILE,
    read_table,
    rotating_weights,
)
from blotter.llm.tokens import tokenizer_path
from blotter.session import create_session
from blotter.storage.scratch import stage, staged


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and set `lang` to the predicted language.

    The model is trained on the labeled rows of the `documents` table in `sf_dir`.
    """
    use_small_batches(spark)
    return filter_identified_languages(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from the texts and recompute `n_chars`. No documents are dropped."""
    use_small_batches(spark)
    return remove_boilerplate_without_counts(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(
        docs, find_similarity_groups(docs, width=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to its target share. Documents with no words are dropped."""
    use_small_batches(spark)
    return materialize_mix(docs, plan_mix(docs, rotating_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into pieces and assign them to 2,048-token sequences."""
    use_small_batches(spark)
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is staged as Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_steps, final_step = (step for _, step in STAGES)
    with ExitStack() as cleanup_stack:
        for step in intermediate_steps:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(staged(step(spark, docs, sf_dir)))
        return stage(final_step(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write one row per training sequence. Entry point for spark-submit."""
    parser = ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(create_session(), args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
