"""Remove the lines that many documents share, such as menus and licence notes. Built-in functions only."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from barkeep.llm.frames import join_edits, join_groups, stored
from barkeep.llm.tables import text_or_empty

_ROW_KEY = ("doc_id", "text_hash")


def remove_common_lines(
    documents: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """One row per input row: `doc_id`, the `text` that is left, `n_lines` before and `n_dropped`.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case. A key of at least
    `min_length` code points that is in at least `min_documents` documents keeps its lines only in the one with the
    largest `doc_id`. Keys are compared by a 128-bit hash, and only hashes and positions are shuffled to count them.

    A null or empty text is one empty line, and a text that loses every line is empty. The work on a text grows
    in proportion to its length. Rows that share a `doc_id` count as one document, and each is cleaned. Rows without
    `doc_id` count as none, and lose their common lines. Other columns are ignored; an empty table gives no rows.
    """
    texts = documents.select(
        "doc_id",
        F.hash(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    lines = stored(_hash_lines(texts, min_length), "line-hashes")
    common = (
        lines.groupBy("hash_a", "hash_b")
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
            count("*").alias("n"),
        )
        .where(col("n_documents") >= min_documents)
    )
    dropped = (
        join_groups(lines, stored(common, "common-lines"), ["hash_a", "hash_b"], "n")
        .where(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*_ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    edited = join_edits(texts, stored(dropped, "dropped-lines"), _ROW_KEY).withColumn(
        "lines", split("text", "\n")
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    reassembled = array_join(
        transform(kept_positions, lambda position: get("lines", position)), "\n"
    )
    return edited.select(
        "doc_id",
        when(col("dropped").isNull(), col("text")).otherwise(reassembled).alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        *_ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(string.whitespace))).where(
        length("line") >= min_length
    )
    key = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    keys = stripped.select(*_ROW_KEY, "position", key.alias("key"))
    hashes = [xxhash64("key").alias("hash_a"), xxhash64(lit(1), "key").alias("hash_b")]
    return keys.select(*_ROW_KEY, "position", *hashes)
