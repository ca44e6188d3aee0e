import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from barkeep.llm import vocabularies
from barkeep.llm.vocabularies import (
    Encoder,
    JsonVocabulary,
    read_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    reference_token_ids,
    generate_documents,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c \u0085  　.,!?'\"-▁é́ßΣ漢🙂7",
    " ",
    " ",
    "\n",
    "a",
    "The",
    "s",
    "'re",
    "ing",
]


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in encoder.encode(pa.array([text or "" for text in texts]), end_id=9)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_tokenized_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    fragments = [*FRAGMENTS, "<|endoftext|>", "<s>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(10_000)],
    ]
    encoder = Encoder(read_vocabulary(resolve_tokenizer_path(name)))
    assert encode_texts(encoder, texts) == [
        [*ids, 9] for ids in reference_token_ids(name, texts)
    ]


@pytest.mark.parametrize(
    ("name", "bound"),
    [(TOKENIZERS[0], "MAX_REMEMBERED"), (TOKENIZERS[1], "MAX_REMEMBERED_IDS")],
)
def test_cache_eviction_does_not_change_token_ids(monkeypatch, name, bound):
    monkeypatch.setattr(vocabularies, bound, 200)
    encoder = Encoder(read_vocabulary(resolve_tokenizer_path(name)))
    texts = [*[text for _, text in generate_documents(20)], *EDGE_CASE_TEXTS]
    assert [
        encode_texts(encoder, [text])[0][:-1] for text in texts
    ] == reference_token_ids(name, texts)


def test_unknown_tokenizer_pipeline_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path(TOKENIZERS[0])).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one\ntwo, three"
    assert encode_texts(Encoder(JsonVocabulary(config_json.encode())), [text]) == [
        [*tokenizers.Tokenizer.from_str(config_json).encode(text).ids, 9]
    ]


def test_unsupported_vocabulary_format_raises():
    with pytest.raises(ValueError, match="neither"):
        read_vocabulary("ranks.tiktoken")
