"""Jobs that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from aislemap.llm import byte_bpe, jaccard, language, neighbours, packing
from aislemap.llm.line_dedup import remove_duplicate_lines
from aislemap.llm.substring_dedup import remove_duplicate_passages
from aislemap.llm.token_store import TokenStore
from aislemap.llm.tokenizing import DocumentEncoder, vocabulary_file
from aislemap.sources.files import Location
from aislemap.sources.scratch import create_scratch_folder

SEQUENCE_LENGTH = 2048
# A file in this size range may hold a single row group, which would be processed by one task.
REPARTITION_BYTE_RANGE = range(1 << 20, 1 << 26)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file across all cores."""
    location = Location(spark, str(data_dir)) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    if location.is_file() and location.size() in REPARTITION_BYTE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters on 75% of the documents and predict every document's language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = docs.withColumn("held_out", fold.eqNullSafe(2))
    filters = language.train_language_filters(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, filters)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line that is within one edit of an earlier line."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier text and report which bytes were removed."""
    docs = read_table(spark, data_dir, "documents")
    return remove_duplicate_passages(docs.select("doc_id", "text"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning digests of both results."""
    path = vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    vocabulary = byte_bpe.Vocabulary.from_file(path)
    encoded = byte_bpe.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(vocabulary.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's position."""
    return sequence_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each chunk's position and token id checksum."""
    path = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    encoder = DocumentEncoder(docs.sparkSession, path, end_id=0)
    chunks = packing.encode_and_split(docs, encoder, SEQUENCE_LENGTH)
    checksummed_chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_chunks, SEQUENCE_LENGTH)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 100 = 0")
    return neighbours.search_index(neighbours.build_index(vectors), queries)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a store, read them back and return their checksums.

    If ``path`` is omitted, the store is created in a new folder in shared scratch storage.
    """
    encoder = DocumentEncoder(
        spark, vocabulary_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    store = TokenStore(spark, path or create_scratch_folder(spark).path)
    store.write(read_table(spark, data_dir, "documents"), encoder)
    return store.read().withColumn("ids_crc32", crc32("ids")).drop("ids")
