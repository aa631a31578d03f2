"""Jobs that apply the corpus operators to stored tables; each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import archives, ball_tree, block_names, hard_negatives, language, mixing, ngram_join, packing, pivot_clusters, syncmers, toxicity, url_rules
from duebook.llm.vectors import usable, whole
from duebook.session import scratch_path

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A stable fold of each document, by its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece, its ids as a checksum."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: each page's record, size and digest."""
    pages = _table(spark, data_dir, "pages")
    path = scratch_path(spark, "archives")
    archives.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    return archives.read_archives(spark, path).select(number("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less than by size, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    fold = _fold("doc_id", 5)
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(fold != 0)
    model = toxicity.fit(toxicity.labelled_texts(docs.select("doc_id", "text"), labels))
    scored = toxicity.toxic_passages(docs, model)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, up to white space, and which one stays."""
    return block_names.exact_duplicates(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to another document."""
    return syncmers.compare_with_edits(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by classifiers fitted on two thirds of those with a known one."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def _whole_vectors(spark: SparkSession, data_dir: str, factor: int) -> DataFrame:
    """The usable embeddings, scaled to integers."""
    rows = _table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    return rows.withColumn("embedding", whole(F.col("embedding"), factor))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    rows = _whole_vectors(spark, data_dir, 1024)
    return ball_tree.top_rows(rows, rows.where("vec_id % 100 = 0"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters, with each cluster's spread."""
    rows = _whole_vectors(spark, data_dir, 64).where(F.size("embedding") == 64)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return pivot_clusters.cluster(rows).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _whole_vectors(spark, data_dir, 256).withColumn("label", label)
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))
