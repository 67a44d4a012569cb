from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.tokenizer import BatchEncoder, Vocabulary
from tests.llm.corpora import documents, generate_edge_case_corpus
from tests.support import collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return vocabulary.encoding()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BatchEncoder(vocabulary)


def unpack_documents(table, seq_len, vocabulary):
    """Yield (doc_id, text) for each packed document, validating the sequence layout."""
    token_ids, position_ids = (
        as_matrix(table[name].combine_chunks(), seq_len)
        for name in ("token_ids", "position_ids")
    )
    eod_token = vocabulary.end_of_document
    chunks_by_doc = defaultdict(dict)
    encoding = vocabulary.encoding()
    for row, tokens, positions in zip(
        table.to_pylist(), token_ids.tolist(), position_ids.tolist()
    ):
        offsets = row["cu_seqlens"]
        assert (offsets[0], offsets[-1]) == (0, row["n_tokens"])
        assert set(zip(tokens[offsets[-1] :], positions[offsets[-1] :])) <= {
            (eod_token, 0)
        }
        segments = zip(
            row["doc_ids"], row["doc_numbers"], row["pieces"], offsets, offsets[1:]
        )
        for doc_id, doc_number, chunk_index, start, stop in segments:
            assert positions[start:stop] == list(range(stop - start))
            chunks_by_doc[doc_id, doc_number][chunk_index] = tokens[start:stop]
    for (doc_id, _), chunks in chunks_by_doc.items():
        *tokens, last_token = (
            token for chunk_index in range(len(chunks)) for token in chunks[chunk_index]
        )
        assert last_token == eod_token and len(chunks) == len(tokens) // seq_len + 1
        yield doc_id, encoding.decode(tokens)


def test_edge_case_rows_round_trip_through_files(spark, vocabulary, tmp_path):
    docs = [*generate_edge_case_corpus(), (8000, "<|endoftext|> is ordinary text")]
    sequences = pack_documents(
        documents(spark, docs), vocabulary, length=128, pool_tokens=5000
    )
    table = write_packed(sequences, str(tmp_path / "packed")).toArrow()
    assert Counter(unpack_documents(table, 128, vocabulary)) == Counter(
        (n, t or "") for n, t in docs
    )
    assert len(table["sequence_id"].unique()) == len(table)


def test_query_is_lossless_with_low_padding_overhead(spark, sample_dir, vocabulary):
    table = queries.packed_sequences(spark, sample_dir).toArrow()
    docs_df = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    assert sorted(unpack_documents(table, 2048, vocabulary)) == sorted(
        collect_rows(docs_df)
    )
    assert table["n_tokens"].to_numpy().mean() > 0.97 * 2048


def test_large_vocabulary_token_ids_do_not_overflow(spark):
    large_vocabulary = Vocabulary({bytes([byte]): 70_000 + byte for byte in range(256)})
    table = pack_documents(
        documents(spark, [(1, "abcde")]), large_vocabulary, length=4
    ).toArrow()
    assert list(unpack_documents(table, 4, large_vocabulary)) == [(1, "abcde")]


def test_empty_table_produces_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()


@given(st.lists(st.text(" \n\t \u0085 　'sa1é.") | st.text(), max_size=4))
def test_batch_encoding_matches_per_text_encoding(encoder, encoding, texts):
    tokens, offsets = encoder.encode(pa.array(texts, pa.string()))
    tokens_by_text = [
        tokens[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert tokens_by_text == [encoding.encode_ordinary(text) for text in texts]


@given(st.lists(st.integers(1, 16)))
def test_best_fit_decreasing_matches_linear_search(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        bin_loads = sorted([*bin_loads, 0], reverse=True)
        bin_loads[
            next(n for n, load in enumerate(bin_loads) if load + length <= 16)
        ] += length
    bins = best_fit_decreasing(lengths, 16)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert sorted(sum(lengths[i] for i in items) for items in bins) == sorted(
        filter(None, bin_loads)
    )
