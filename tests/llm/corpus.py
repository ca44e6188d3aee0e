"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barkeep.llm.vocabularies import resolve_tokenizer_path

Document = tuple[int | None, str | None]

TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "  two  words \n",
    "It's 12,345.6 -- we've <|endoftext|>\n\n<|endoftext|>, <s> and </s>!",
    "Ünïcödé É é é ß İ ΟΔΟΣ. 漢字かな 🙂🙂 a  b  \n c\u0085 \n\nd　  e",
    "nul\x00byte \x1c\x1f \x0b\x0c under▁line ▁ ▁▁x);\r\n",
    "x" * 3_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "_doc_id _hash _page _row _words a b block bytes digest dropped end epoch group ids key label line lines n "
    "n_shingles n_tokens position predicted quota rank root row score start text_hash tile votes weight"
).split()


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 2
) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with extra columns whose names collide with the operators' own."""
    doc_ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in [*CLASHING_NAMES, "odd.name"]})


def make_edge_case_documents(first_id: int = 1_000) -> list[Document]:
    """Return the edge-case texts, a duplicated row, a doc_id with two texts, and a row with a null doc_id."""
    duplicate_row = (first_id - 1, "a row that comes twice")
    shared_id = first_id - 2
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (shared_id, "one text"),
        (shared_id, "and another"),
        (None, "a row without an id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_edge_cases]


def words(rng: random.Random, n: int) -> list[str]:
    syllables = (
        "ta",
        "ri",
        "mon",
        "el",
        "sku",
        "pé",
        "dor",
        "wi",
        "an",
        "go",
        "lu",
        "nesh",
        "ob",
        "kra",
        "ze",
        "fi",
    )
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def generate_sentences(
    rng: random.Random, n: int, length: int | None = None
) -> list[str]:
    return [
        " ".join(words(rng, length or rng.randint(1, 25))).capitalize() + "."
        for _ in range(n)
    ]


def generate_documents(n: int, seed: int = 0, first_id: int = 0) -> list[Document]:
    rng = random.Random(seed)
    return [
        (first_id + i, " ".join(generate_sentences(rng, rng.randint(1, 20))))
        for i in range(n)
    ]


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the expected token ids by encoding each full text directly with the tokenizer's library."""
    non_null_texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        ).encode(non_null_texts, num_threads=1)
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in non_null_texts
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
