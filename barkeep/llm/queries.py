"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from barkeep.llm import vector_search
from barkeep.llm.exact_dedup import mark_exact_duplicates
from barkeep.llm.frames import use_small_arrow_batches
from barkeep.llm.jaccard_join import find_similar_components
from barkeep.llm.line_dedup import remove_common_lines
from barkeep.llm.mixing import MIX_COLUMNS, MixTarget, mix_sources
from barkeep.llm.packing import HarmonicPacker, pack_documents, unpack_sequences
from barkeep.llm.span_dedup import remove_repeated_spans
from barkeep.llm.tables import ensure_min_parallelism, read_table
from barkeep.llm.token_counts import count_tokens
from barkeep.llm.token_files import read_token_files, write_token_files
from barkeep.llm.toxicity import classifier
from barkeep.llm.vocabularies import resolve_tokenizer_path
from barkeep.scratch import new_scratch_path

CONTEXT_TOKENS = 4096


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction, and whether its label was held out of training."""
    documents = _read_documents_for_udfs(spark, data_dir)
    scored = train_toxicity_model(documents, data_dir).score(documents)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back, and return each document's offset and checksum."""
    use_small_arrow_batches(spark)
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by fixed-point (1/64) inner product for embeddings with an id divisible by 20."""
    vector = vector_search.to_fixed_point(col("embedding"), scale=64)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return vector_search.search(
        vector_search.build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        _read_documents_for_udfs(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_whole"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return find_similar_components(
        _read_documents_for_udfs(spark, data_dir), width=5, percent=80
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix at 95% of the entropy of a uniform source mix, with at most four epochs per source."""
    target = MixTarget(entropy=0.95, max_epochs=4, budget=1)
    return mix_sources(read_table(spark, data_dir, "documents"), target).select(
        "doc_id", "source", *MIX_COLUMNS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the document kept for that group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return each cleaned document with the removed ranges."""
    cleaned = remove_repeated_spans(
        _read_documents_for_udfs(spark, data_dir), span_sentences=3, min_words=20
    )
    n_passages = size("removed").cast("bigint")
    return cleaned.select(
        "doc_id",
        n_passages.alias("n_removed_passages"),
        "n_removed_bytes",
        "removed",
        "text",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into context-length sequences and return the position of each document chunk."""
    return unpack_sequences(
        build_training_sequences(_read_documents_for_udfs(spark, data_dir))
    ).drop("ids")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, and return each document's line counts and cleaned-text hash."""
    cleaned = remove_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    documents: DataFrame, data_dir: str
) -> classifier.ToxicityModel:
    """Train a toxicity model on `documents` using the labels in `data_dir`, excluding the held-out split."""
    return classifier.train(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~is_held_out()),
    )


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Tokenize `documents` with word-level BPE and pack them into sequences, using 2 as the end-of-document id."""
    packer = HarmonicPacker(capacity=CONTEXT_TOKENS)
    return pack_documents(
        documents, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2, packer=packer
    )


def _read_documents_for_udfs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_arrow_batches(spark)
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))
