"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, tables_dir)`` and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm import (decontaminate, edited_digests, lexical_search, near_duplicates, page_text, quality_gam, repeated_lines,
                          repeated_passages, repeated_strings, secret_scan, source_mix, vector_codes, warc)
from lampyris.sources.tables import read_table
from lampyris.workspace import new_location, write_table

#: Texts that score less are rejected.
LEAST_QUALITY = 0.3


def held_out(doc_id="doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document so that the sources meet their target weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return source_mix.mix_sources(docs, F.array("source")).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model that saw no held-out label."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality_gam.train(docs, labels.where(~held_out()))
    return quality_gam.quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontaminate.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are gone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lines = F.length(F.coalesce("text", F.lit(""))) - F.length(F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(""))) + 1
    return (repeated_lines.drop_repeated_lines(docs.withColumn("n_lines", lines.cast("long")), count="n_dropped")
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by a model trained on what the patterns find."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_scan.secret_report(docs, secret_scan.train(secret_scan.labelled_samples(docs)))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, free of what its site adds."""
    return page_text.main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives written from all pages hold: one record per page, repeated payloads once."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), new_location(spark, "warc"))
    return warc.read_archives(archives, payloads=False).where("kind != 'gap'").select(
        F.substring_index("record_id", ":", -1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"),
        F.substring_index("refers_to", ":", -1).try_cast("long").alias("refers_to"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy and of the next document."""
    return edited_digests.compare_with_edits(read_table(spark, tables_dir, "documents"))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes from earlier documents are gone."""
    left = repeated_strings.remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words from earlier documents are gone."""
    left = repeated_passages.drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for every benchmark item."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every embedding, its error and that of its label."""
    coded, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    written = write_table(coded, new_location(spark, "embedding-codes"))
    return vector_codes.add_label_error(written).select("vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
