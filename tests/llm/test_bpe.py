import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendhouse.llm import bpe, tokenizing
from lendhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lendhouse.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from lendhouse.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df


def as_bytes(ids):
    return np.array(ids, ID_TYPE).tobytes()


def make_bpe_edge_case_rows():
    rng = random.Random(3)
    fragments = [
        *"aAs'.,!? \n\t\r1é́ 　\x1c中😀ΣI<|",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
        "\U000323b0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4_000)
    ]
    texts += [
        "a" * 3_001,
        "=" * 700,
        " " * 300 + "x",
        "".join(rng.choices("abcdefgh", k=5_000)),
        "aaa aaaa aaaaa",
    ]
    # Characters that split into multiple words after normalization.
    texts += ["one İx two \u0958\u0958 three"]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))


@pytest.mark.parametrize("lexicon_words", [0, 300, 100_000])
def test_encode_matches_reference_tokenizer_for_any_lexicon_size(
    spark, vocabulary, library, lexicon_words
):
    docs = make_documents_df(spark, make_bpe_edge_case_rows())
    encoded = bpe.encode(
        docs, vocabulary, bpe.build_lexicon(docs, vocabulary, lexicon_words)
    )
    assert to_multiset(
        bpe.decode(encoded, vocabulary).select("doc_id", "ids", "decoded")
    ) == to_multiset(
        [
            (doc_id, as_bytes(library.encode(text or "").ids), text or "")
            for doc_id, text in make_bpe_edge_case_rows()
        ]
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(4)
    id_sequences = [
        rng.choices([*range(94, 260), 50_256, 60_000], k=rng.randint(0, 8))
        for _ in range(500)
    ]
    df = make_df(
        spark,
        "number int, ids binary",
        [*enumerate(map(as_bytes, id_sequences)), (-1, None)],
    )
    expected = [
        (index, library.decode(ids, skip_special_tokens=False))
        for index, ids in enumerate(id_sequences)
    ]
    assert to_multiset(bpe.decode(df, vocabulary).drop("ids")) == to_multiset(
        [*expected, (-1, "")]
    )


def test_handles_empty_input_and_null_text(spark, vocabulary):
    lexicon = bpe.build_lexicon(make_documents_df(spark, []), vocabulary)
    assert bpe.encode(make_documents_df(spark, []), vocabulary, lexicon).isEmpty()
    null_text_docs = make_documents_df(spark, [(1, None)])
    encoded = bpe.encode(
        null_text_docs, vocabulary, bpe.build_lexicon(null_text_docs, vocabulary)
    )
    assert to_multiset(bpe.decode(encoded, vocabulary).select("ids", "decoded")) == {
        (b"", ""): 1
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(resolve_tokenizer_path(WORD_TOKENIZER))


def make_mapped_lexicon(entries, folder):
    (folder / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon.map(str(folder / "lexicon"))


WORDS = st.text("abc", max_size=4).map(str.encode)


@settings(deadline=None, database=None)
@given(
    entries=st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3).map(tuple)),
    others=st.lists(WORDS),
)
def test_transducer_maps_exactly_the_lexicon_words(tmp_path_factory, entries, others):
    words = [*entries, *others]
    is_known, ids = make_mapped_lexicon(
        entries, tmp_path_factory.mktemp("lexicon")
    ).look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.filter(is_known).to_pylist() == [
        as_bytes(entries[word]) for word in words if word in entries
    ]


def test_words_with_different_ids_share_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": (), b"ed": (8,), b"ing": (9,)}
    entries = {
        stem + suffix: (stem_id, *ids)
        for stem, stem_id in stems.items()
        for suffix, ids in suffixes.items()
    }
    # The start state, one state each before "alk", "lk", "k", a suffix, "d", "ng" and "g", and the final state.
    assert len(make_mapped_lexicon(entries, tmp_path).final_outputs) == 9


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunked_tokenization_matches_full_text_tokenization(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    assert tokenizing.can_be_chunked(json.loads(tokenizer.to_str()))
    tokenized = tokenizing.tokenize(
        make_documents_df(spark, make_bpe_edge_case_rows()),
        resolve_tokenizer_path(name),
    )
    assert to_multiset(tokenized.select("doc_id", "ids")) == to_multiset(
        [
            (doc_id, as_bytes(tokenizer.encode(text or "").ids))
            for doc_id, text in make_bpe_edge_case_rows()
        ]
    )


def test_unrecognized_tokenizer_encodes_full_text_without_truncation(
    spark, library, tmp_path
):
    config = json.loads(library.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "One line.\nAnother, longer one"
    expected = as_bytes(tokenizer.encode(text).ids)
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert (
        tokenizing.tokenize(
            make_documents_df(spark, [(1, text)]), tmp_path / "tokenizer.json"
        )
        .first()
        .ids
        == expected
    )


@pytest.mark.parametrize("memory", [0, 2_000, 10**9])
def test_chunk_cache_size_does_not_affect_results(monkeypatch, memory):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", memory)
    identity_encoder = tokenizing.ChunkEncoder(
        lambda chunks: chunks.cast(pa.large_binary())
    )
    rng = random.Random(5)
    for texts in (
        [generate_text(rng, 40), "", generate_text(rng, 9)] for _ in range(6)
    ):
        assert identity_encoder(pa.array(texts)).to_pylist() == [
            text.encode() for text in texts
        ]
