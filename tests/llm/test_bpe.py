"""Test the BPE transducer and decoder against the ``tokenizers`` library."""

import hashlib
import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from beatledger.llm import bpe, queries, tokens
from beatledger.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, read_tokenizer
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.samples import create_df


@pytest.fixture(params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def definition(request) -> str:
    return read_tokenizer(request.param)


@pytest.fixture
def texts(draw) -> list[str]:
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    edge_case_chars = list("".join(edge_cases))
    random_chars = [
        chr(code_point)
        for code_point in draw.sample(range(0x20000), 3_000)
        if not 0xD800 <= code_point < 0xE000
    ]
    alphabets = [
        edge_case_chars,
        edge_case_chars + random_chars,
        [*map(chr, range(0x250)), *" \n\t's" * 60],
    ]
    random_texts = [
        "".join(draw.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(300)
    ]
    return [
        *edge_cases,
        *random_texts,
        "a" * 5_000,
        "!" * 999,
        generate_text(draw, 2_000, "etaoins").replace(" ", ""),
        "日本" * 700,
    ]


def encode_with_library(definition: str, text: str) -> list[int]:
    return tokens.load_tokenizer(definition).encode(text, add_special_tokens=False).ids


def build_tokenizer_definition(merges: list[tuple[str, str]]) -> str:
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    vocab_tokens = [*bpe.BYTE_TO_UNICODE, *map("".join, merges)]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab_tokens)},
        "merges": merges,
    }
    return json.dumps(spec | {"added_tokens": []})


def test_token_round_trip_query_matches_library(spark, corpus):
    definition = read_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = encode_with_library(definition, text or "")
        hash_inputs = [
            " ".join(map(str, ids)),
            tokens.load_tokenizer(definition).decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs],
            )
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, str(corpus))) == sorted(
        expected
    )


def test_chunked_encoding_matches_library_with_cache_eviction(
    definition, texts, monkeypatch
):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 1_000)
    transducer = bpe.Transducer(bpe.load_vocabulary(definition))
    transducer_encoder = tokens.ChunkEncoder(transducer.encode)
    for encoder, batch in product(
        [transducer_encoder, tokens.build_batch_encoder(definition)],
        [texts, [""], texts[::-1]],
    ):
        assert encoder(pa.array(["skipped", *batch])[1:]).to_pylist() == [
            encode_with_library(definition, text) for text in batch
        ]


def test_falls_back_to_whole_texts_when_chunked_encoding_is_unsupported(texts):
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_definition = json.dumps(spec)
    assert tokens.supports_chunked_encoding(
        read_tokenizer(BYTE_TOKENIZER)
    ) and not tokens.supports_chunked_encoding(prefix_space_definition)
    assert tokens.build_batch_encoder(prefix_space_definition)(
        pa.array(texts)
    ).to_pylist() == [
        encode_with_library(prefix_space_definition, text) for text in texts
    ]


def test_lookahead_covers_merge_chain_determined_by_last_byte():
    definition = build_tokenizer_definition(
        [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    )
    transducer = bpe.Transducer(vocabulary := bpe.Vocabulary(definition))
    assert vocabulary.lookahead == 5
    assert (
        encode_with_library(definition, "abcde")[0]
        != encode_with_library(definition, "abcdef")[0]
    )
    for text in (
        f"{'x' * padding}{word}" * 3
        for padding in range(30)
        for word in ("abcde", "abcdef")
    ):
        assert transducer.encode(text) == encode_with_library(definition, text)


def test_long_word_is_encoded_incrementally_in_constant_memory(definition, draw):
    transducer = bpe.Transducer(vocabulary := bpe.load_vocabulary(definition))
    word = generate_text(draw, 3_000, "etaoins").replace(" ", "")
    emitted_ids = []
    for byte in word.encode():
        emitted_ids += transducer.feed(bytes([byte]))
        assert len(transducer.buffer) <= 2 * vocabulary.lookahead + 2
    assert emitted_ids + transducer.end_word() == encode_with_library(definition, word)


def test_incremental_decoding_matches_library(definition, texts, draw):
    decoder = bpe.Decoder(bpe.load_vocabulary(definition), readable=False)
    random_sequences = [
        draw.choices([*range(300), 49_406, 50_256, 70_000], k=30) for _ in range(200)
    ]
    for ids in [
        encode_with_library(definition, text) for text in texts
    ] + random_sequences:
        text = (
            "".join(decoder.feed(np.array([token_id])) for token_id in ids)
            + decoder.finish()
        )
        assert text == tokens.load_tokenizer(definition).decode(
            ids, skip_special_tokens=False
        )


def test_decode_returns_readable_text_and_preserves_other_columns(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["Héllo  WÖRLD!", None, None]),
        "result",
        "token_ids",
        "decoded",
    )
    decoded_df = bpe.decode(bpe.encode(docs_df), readable=True)
    assert collect_sorted_rows(decoded_df, "decoded", "result") == [
        ("", "result"),
        ("", "result"),
        ("héllo wörld !", "result"),
    ]
    invalid_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([None, -5, 320, 2**31 - 1],)]
    )
    assert collect_sorted_rows(bpe.decode(invalid_ids_df), "decoded") == [
        ("",),
        ("a</w>",),
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before the merge"):
        bpe.compute_required_lookahead([("ab", "c"), ("a", "b")])
