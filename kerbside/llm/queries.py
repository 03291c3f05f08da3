"""Queries that run the corpus operators with production settings on a data directory.

The directory contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html),
`embeddings` (vec_id, embedding, label) and `benchmark` (item_id, text), each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    katz,
    language_id,
    main_text,
    mixing,
    suffix_dedup,
    token_files,
    warc,
)
from kerbside.llm.lookups import join_lookup
from kerbside.llm.workspace import stage
from kerbside.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold, out of five. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    documents, benchmark = (
        read_table(spark, data, name) for name in ("documents", "benchmark")
    )
    closest_match = F.get("leaks", 0)
    return decontamination.find_leaks(documents, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["edit_distance"].alias("edit_distance"),
    )


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data, "pages"), warc_dir)
    records = warc.read_archives(spark, warc_dir).filter(
        F.col("record_type") != "warcinfo"
    )
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    columns = ["page_id", *payload_columns, "record_type", "refers_to"]
    records = stage(records.withColumns(payload_columns).select(*columns, "record_id"))

    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    originals = responses.select(
        "record_id", *payload_columns, F.col("page_id").alias("refers_to")
    )
    revisit_refs = records.filter(is_revisit).select(
        "page_id", "record_type", F.col("refers_to").alias("record_id")
    )
    revisits = join_lookup(revisit_refs, originals.distinct(), "record_id", "left")
    return responses.select(columns).unionByName(revisits.select(columns))


def similar_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Return each vector's same-label links (cosine similarity >= 0.98) and connected component."""
    config = embedding_dedup.SearchConfig(threshold=0.98)
    return embedding_dedup.link_similar(read_table(spark, data, "embeddings"), config)


def similar_documents(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's connected component (Jaccard similarity >= 0.9, 3-word shingles)."""
    documents = read_table(spark, data, "documents")
    return jaccard_join.link_similar(documents, shingle_words=3, threshold=0.9)


def repeated_strings(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    deduped = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data, "documents"), min_bytes=100
    )
    n_kept = F.octet_length("kept_bytes")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped.select(
        "doc_id",
        (n_kept + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_tokens(spark: SparkSession, data: str) -> DataFrame:
    """Return the offset, count and checksum of each document's token ids in bit-packed files."""
    return write_and_list_tokens(
        read_table(spark, data, "documents"), new_scratch_path(spark, "tokens")
    )


def write_and_list_tokens(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and list their documents. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(documents, output_dir, tokenizer_file, END_ID)
    tokens = token_files.read_tokens(documents.sparkSession, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract each page's main text with a block classifier trained on a sample of the pages."""
    pages = read_table(spark, data, "pages")
    extracted = main_text.extract(pages, main_text.train(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return the word count taken from each document with source weights 5, 2, 1, 5, ..."""
    scored = mixing.with_size_and_quality(read_table(spark, data, "documents"))
    sizes = stage(scored.select("doc_id", "source", "size", "quality"))
    mixture = mixing.compute_mixture(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixture.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model, with fold 1 held out."""
    documents = read_table(spark, data, "documents")
    model = katz.train(
        documents.filter(~in_fold(1)), new_scratch_path(spark, "katz"), order=2
    )
    return katz.score(documents, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language, with fold 0 held out from training."""
    documents = read_table(spark, data, "documents")
    model = language_id.train(documents.filter(~in_fold(0)))
    predictions = language_id.identify_language(documents, model)
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score"
    )
