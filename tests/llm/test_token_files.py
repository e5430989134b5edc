"""Tests for token files against whole-text tokenization, and for the VByte codec."""

import zlib
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from equisift.errors import SettingsError
from equisift.llm import queries, token_files, tokenizing, vbyte
from equisift.llm.arrays import lengths_to_offsets, unpack
from equisift.llm.token_files import decode_file, read_token_files, write_token_files
from equisift.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
RNG = Random(5)
ROWS = [
    (RNG.randrange(10**12), generate_text(RNG, 60) + ".\n") for _ in range(150)
] + EDGE_CASE_ROWS

FRAGMENTS = [*" \n\t\r.,'!1aZé漢🙂 \u0085 　\x1c", "  ", "'s", "the", "<|endoftext|>"]
FRAGMENTS += [*"×÷ŁжЁ*?-\x00\x01", "\nA", " word", "counterrevolutionaries", "qzxj" * 4]


def reference_encode(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, EOS_TOKEN_ID) for encoding in encodings]


@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(254, 257))))
@settings(deadline=None)
def test_vbyte_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.uint32)
    lengths = np.array([len(row) for row in rows], np.int64)
    control, data = (
        unpack(stream)[0]
        for stream in vbyte.encode(values, lengths_to_offsets(lengths))
    )
    assert vbyte.decode(control, data, lengths).tolist() == values.tolist()


def test_vbyte_stores_lengths_in_separate_control_bytes():
    control, data = vbyte.encode(np.array([1, 256, 65_536, 2**24, 7]), np.array([0, 5]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_splitting_and_caching_preserve_token_ids(spark, name):
    texts = ["".join(RNG.choices(FRAGMENTS, k=RNG.randrange(14))) for _ in range(6_000)]
    encoder = TextEncoder(spark, resolve_tokenizer_path(name))
    encoded = []
    with mock.patch.object(tokenizing, "_CACHE_SLOTS", 500):
        for start in range(0, len(texts), 1_000):
            ids, offsets = encoder.encode(
                pa.array(texts[start : start + 1_000]), EOS_TOKEN_ID
            )
            encoded += [tuple(part) for part in np.split(ids, offsets[1:-1])]
    assert encoded == reference_encode(name, texts)


@pytest.mark.parametrize("added", ["nure", "ko.", "ba ko", "<x>"])
def test_matches_added_tokens_within_words_and_across_split_boundaries(
    spark, tmp_path, added
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    tokenizer.add_tokens([added])
    tokenizer.save(f"{tmp_path}/extended.json")
    text = "minuresa ba ko. ti<x>vo\nle"
    ids, _ = TextEncoder(spark, f"{tmp_path}/extended.json").encode(
        pa.array([text]), EOS_TOKEN_ID
    )
    assert ids.tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def test_all_one_and_two_byte_characters_match_reference_encoding(spark):
    texts = [
        f"a {chr(codepoint)}b{chr(codepoint)}!\n{chr(codepoint)}"
        for codepoint in range(0x800)
    ]
    encoder = TextEncoder(spark, resolve_tokenizer_path(BYTE_BPE_FILE))
    for batch in (texts, [""], ["a"], texts):
        ids, offsets = encoder.encode(pa.array(batch), EOS_TOKEN_ID)
        assert list(map(tuple, np.split(ids, offsets[1:-1]))) == reference_encode(
            BYTE_BPE_FILE, batch
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files") / "tokens"
    write_token_files(
        documents(spark, ROWS),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        str(folder),
        EOS_TOKEN_ID,
        1_500,
    )
    return folder


def test_files_contain_all_documents_sorted_by_doc_id(spark, folder):
    stored = read_token_files(spark, str(folder)).orderBy("start").collect()
    doc_ids, texts = zip(*ROWS)
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored
    ) == Counter(zip(doc_ids, reference_encode(BYTE_BPE_FILE, texts)))
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert [row.start for row in stored] == list(
        lengths_to_offsets([row.n_tokens for row in stored])[:-1]
    )

    files = sorted(folder.glob("part-*"))
    decoded = pa.Table.from_batches(
        batch for f in files for batch in decode_file(f.read_bytes())
    )
    assert len(files) > 16 and decoded["start"].to_pylist() == [
        row.start for row in stored
    ]


def test_token_ids_are_ranked_by_corpus_frequency(folder):
    token_counts = Counter(
        n
        for ids in reference_encode(BYTE_BPE_FILE, [text for _, text in ROWS])
        for n in ids
    )
    ranked_ids = np.frombuffer(
        max(folder.glob("part-*")).read_bytes(), "<u4", len(token_counts), offset=24
    )
    assert ranked_ids.tolist() == sorted(
        token_counts, key=lambda n: (-token_counts[n], n)
    )


def test_rejects_corrupt_file(folder):
    content = min(folder.glob("part-*")).read_bytes()
    # Deliberately corrupt the file by truncating it or overwriting the start of its header.
    for corrupted in (content[:-3], b"SOMETHING" + content[9:]):
        with pytest.raises(ValueError):
            list(decode_file(corrupted))


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        f"{tmp_path}/none",
        EOS_TOKEN_ID,
    )
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_rejects_eos_token_id_outside_vocabulary(spark, tmp_path):
    with pytest.raises(SettingsError):
        write_token_files(
            documents(spark, []),
            resolve_tokenizer_path(BYTE_BPE_FILE),
            f"{tmp_path}/no",
            -1,
        )


def test_query_matches_reference_tokenizer_on_sample(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    encoded = reference_encode(BYTE_BPE_FILE, texts)
    lengths = [len(ids) for ids in encoded]
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in encoded]
    expected = list(zip(doc_ids, lengths_to_offsets(lengths), lengths, checksums))
    assert (
        sorted(queries.token_file_round_trip(spark, sample_dir).collect()) == expected
    )


def test_write_limits_arrow_batch_size(spark, tmp_path):
    def reject_large_batches(batches, *_):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield batch

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    location = f"{tmp_path}/tokens"
    docs = spark.range(1_000, numPartitions=1).selectExpr(
        "id doc_id", "repeat(' word', 1000) text"
    )
    with mock.patch.object(token_files, "text_slices", reject_large_batches):
        write_token_files(
            docs, resolve_tokenizer_path(BYTE_BPE_FILE), location, EOS_TOKEN_ID
        )
    (ids,) = reference_encode(BYTE_BPE_FILE, [" word" * 1_000])
    stored = read_token_files(spark, location).groupBy("ids").count().collect()
    assert stored == [(np.array(ids, "<u4").tobytes(), 1_000)]
    assert spark.conf.get(conf_key) == original_value
