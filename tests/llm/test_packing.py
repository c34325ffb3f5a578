"""Tests for Hilbert curve ordering, tokenizer parity and the sequence packing round trip."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    query_corpus,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from threadtiers.llm import queries, tokenization
from threadtiers.llm.hilbert import hilbert_keys
from threadtiers.llm.packing import PackingConfig, assemble_sequences, pack_documents
from threadtiers.llm.tokenization import Encoder, read_tokenizer

FRAGMENTS = [*" \n\t\x0b\x1c\xa0'.,!*1aZÉßΣİ漢😀\N{COMBINING DIAERESIS}"]
FRAGMENTS += ["'s", "The", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return Encoder(
        read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], request.param)))
    )


def assert_encoding_matches_reference(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_fast_paths_match_reference_tokenizer(encoder, texts):
    assert_encoding_matches_reference(encoder, texts)


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 4_000)
    for seed in range(6):
        assert_encoding_matches_reference(
            encoder, [generate_text(200, seed), generate_text(100, 0)]
        )


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trip_with_edge_case_rows_and_conflicting_columns(
    spark, no_broadcast
):
    records = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_text(n % 7 * 40, n % 20)) for n in range(60)),
    ]
    docs_df = make_documents_df(spark, records)
    config = PackingConfig(sequence_length=500, pad_id=7)
    packed_df = pack_documents(
        with_conflicting_columns(docs_df, "tokens", "position"), config
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    token_stream, documents = [], []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 500)
        assert piece.offset + piece.length <= 500 and piece.length == len(piece.ids)
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
        documents += [] if piece.start else [(piece.doc_id, piece.doc_tokens, [])]
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(piece.ids)
        token_stream += piece.ids
    encode = Tokenizer.from_str(read_tokenizer()).encode
    expected = [
        (i, (*encode(text or "", add_special_tokens=False).ids, 2))
        for i, text in records
    ]
    assert Counter(
        (i, tuple(ids)) for i, n, ids in documents if n == len(ids)
    ) == Counter(expected)
    assert [p.curve_key for p in pieces] == sorted(p.curve_key for p in pieces)

    sequences = sorted(assemble_sequences(packed_df, config).collect())
    assert [i for s in sequences for i in s.input_ids] == token_stream + [7] * (
        -len(token_stream) % 500
    )
    assert rows(pack_documents(docs_df.repartition(3), config)) == rows(packed_df)


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [(1, "the the the")])
    assert [
        len(row.input_ids)
        for row in assemble_sequences(pack_documents(docs_df)).collect()
    ] == [4]
    assert rows(pack_documents(docs_df.limit(0))) == []


def test_hilbert_ordering_clusters_documents_by_language(spark, medium_folder):
    languages = dict(query_corpus(medium_folder, "SELECT doc_id, lang FROM documents"))
    sequence_langs = defaultdict(list)
    for piece in (
        queries.packed_pieces(spark, medium_folder).orderBy("offset").collect()
    ):
        sequence_langs[piece.sequence_id].append(languages[piece.doc_id])
    matches = [
        a == b for langs in sequence_langs.values() for a, b in zip(langs, langs[1:])
    ]
    random_baseline = sum(
        (n / len(languages)) ** 2 for n in Counter(languages.values()).values()
    )
    assert random_baseline < 0.5 and sum(matches) > 0.75 * len(matches)
