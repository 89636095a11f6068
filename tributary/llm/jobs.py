"""Ready-to-run jobs: each applies one operator to the tables below a root folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.llm.alignment import align_tokens
from tributary.llm.chats import format_conversations
from tributary.llm.codebooks import compress_vectors
from tributary.llm.decontamination import find_benchmark
from tributary.llm.mixing import mix_documents
from tributary.llm.neardup import near_duplicates
from tributary.llm.neighbours import nearest_neighbours
from tributary.llm.passages import repeated_passages
from tributary.llm.quality import judge_quality
from tributary.llm.sharding import shard_records
from tributary.llm.storage import stored
from tributary.llm.substrings import remove_repeats
from tributary.llm.toxicity import judge_toxicity
from tributary.llm.warc import archived_pages, write_archives
from tributary.session import new_run_dir
from tributary.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_records(_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix to target weights takes each document."""
    return mix_documents(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    pages, folder = _table(spark, root, "pages"), new_run_dir(spark, "warc")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return archived_pages(spark, folder).withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def render_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The maximal logged conversations as training texts."""
    return format_conversations(_table(spark, root, "conversations"))


def filter_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of all documents and whether each is kept."""
    return judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents by a model fitted on the labelled ones."""
    return judge_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, directly or through others, as one group."""
    return near_duplicates(_table(spark, root, "documents"), words=2, percent=80)


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs of 50 words or more that repeat across all documents."""
    return repeated_passages(_table(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What remains of all documents without strings of 100 bytes that occur earlier."""
    return remove_repeats(_table(spark, root, "documents")).drop("kept")


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of four bytes, with the error of each and of all that share its label."""
    codes, codebooks = compress_vectors(_table(spark, root, "embeddings"))
    codes = stored(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def align_tokenizers(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document; their files lie in ``tokenizers`` or else in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = align_tokens(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest)
    return found.withColumnRenamed("groups", "groups_sha256")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
