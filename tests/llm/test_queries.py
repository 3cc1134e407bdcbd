"""Integration tests for the built-in corpus queries and the pipeline, using the exported tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendhouse.llm import packing, queries
from lendhouse.llm.shingles import SimilarityConfig
from lendhouse.llm.suffix_tree import SuffixTreeConfig
from lendhouse.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from lendhouse.runtime import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.llm.test_jaccard import cluster_brute_force
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_quality import counted_by_hand
from tests.llm.test_suffix_tree import ReferenceSuffixTree
from tests.support import to_multiset


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def validate_and_index_rows(result_df, schema, docs):
    """Assert that the leading columns match the schema and each document appears once; return rows sorted by ID."""
    assert ", ".join(" ".join(column) for column in result_df.dtypes).startswith(schema)
    rows = sorted(result_df.collect())
    assert [row.doc_id for row in rows] == list(docs)
    return rows


def encode_documents(tokenizer_name, docs, *suffix_ids):
    encodings = Tokenizer.from_file(
        str(resolve_tokenizer_path(tokenizer_name))
    ).encode_batch([row["text"] for row in docs.values()])
    return {
        doc_id: np.array([*encoding.ids, *suffix_ids], ID_TYPE)
        for doc_id, encoding in zip(docs, encodings)
    }


def test_interleaved_shards(spark, folder, docs):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    for row in validate_and_index_rows(
        queries.interleaved_shards(spark, folder), schema, docs
    ):
        text_bytes = docs[row.doc_id]["text"].encode()
        assert (
            row[1:4] == (len(text_bytes) + 1, zlib.crc32(text_bytes), "rows")
            and row.slot < len(docs) / 8
        )


def test_quality_assessments(spark, folder, docs):
    count_fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    schema = f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean"
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    for row in validate_and_index_rows(
        queries.quality_assessments(spark, folder), schema, docs
    ):
        assert row[1:6] == counted_by_hand(docs[row.doc_id]["text"])
        assert row.doc_id not in labels or row.kept == (
            labels[row.doc_id] == 1 and not row.base_failed
        )


def test_personal_data_spans(spark, folder, docs):
    count_fields = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    schema = f"doc_id bigint, {count_fields}, base_sha256 string, spans string"
    for row in validate_and_index_rows(
        queries.personal_data_spans(spark, folder), schema, docs
    ):
        spans = [
            ":".join(map(str, span))
            for span in find_reference_spans(docs[row.doc_id]["text"])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert sum(row[1:5]) == len(spans) and set(spans) <= set(row.spans.split(","))


def test_bpe_round_trip(spark, folder, docs):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    token_ids = encode_documents(queries.BYTE_TOKENIZER, docs)
    for row in validate_and_index_rows(
        queries.bpe_round_trip(spark, folder), schema, docs
    ):
        digests = [
            hashlib.sha256(payload).hexdigest()
            for payload in (token_ids[row.doc_id], docs[row.doc_id]["text"].encode())
        ]
        assert row[1:] == (len(token_ids[row.doc_id]), *digests)


def test_embedding_duplicates(spark, folder):
    result_df = queries.embedding_duplicates(spark, folder)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_multiset(result_df.select("vec_id")) == to_multiset(
        queries.read_table(spark, folder, "embeddings").select("vec_id")
    )


def test_suffix_tree_scores(spark, folder, docs):
    count_fields = "n_tokens bigint, n_known bigint, train_tokens bigint"
    schema = f"doc_id bigint, held_out boolean, {count_fields}, base_score double, score double"
    rows = validate_and_index_rows(
        queries.suffix_tree_scores(spark, folder), schema, docs
    )
    reference = ReferenceSuffixTree(
        [docs[row.doc_id]["text"] for row in rows if not row.held_out],
        SuffixTreeConfig(),
    )
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            zlib.crc32(b"%d" % row.doc_id) % 5 == 1,
            reference.totals[()],
        )
        expected = reference.result(docs[row.doc_id]["text"])
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_packed_sequences(spark, folder, docs):
    packed_df = queries.packed_sequences(spark, folder)
    token_ids = encode_documents(queries.BYTE_TOKENIZER, docs, 2)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    rows = packed_df.collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert (
        len({row.sequence_id for row in rows})
        <= 1.03 * total_tokens / queries.SEQUENCE_LENGTH
    )


def test_language_predictions(spark, folder, docs):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = validate_and_index_rows(
        queries.language_predictions(spark, folder), schema, docs
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_stored_tokens(spark, folder, docs):
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    token_ids = encode_documents(queries.WORD_TOKENIZER, docs, 1)
    offset = 0
    for row in validate_and_index_rows(
        queries.stored_tokens(spark, folder), schema, docs
    ):
        assert row[1:] == (
            offset,
            len(token_ids[row.doc_id]),
            zlib.crc32(token_ids[row.doc_id]),
        )
        offset += row.n_tokens


def test_shingle_duplicates(spark, folder, docs):
    schema = "doc_id bigint, n_shingles bigint, component_id bigint"
    rows = validate_and_index_rows(
        queries.shingle_duplicates(spark, folder), schema, docs
    )
    input_rows = [(doc_id, row["text"]) for doc_id, row in docs.items()]
    assert to_multiset(rows) == to_multiset(
        cluster_brute_force(input_rows, SimilarityConfig(3, 90))
    )


def test_pipeline_stage_outputs_including_edge_case_rows(spark, folder, docs):
    rows = [(doc_id, row["text"]) for doc_id, row in docs.items()]
    current_df = make_documents_df(
        spark, rows + rows[:9] + [(None, rows[9][1])] + make_edge_case_rows()
    )
    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, current_df, folder))
        assert stage_name == "packing" or result_df.dtypes == current_df.dtypes
        current_df, stage_outputs[stage_name] = result_df, result_df.collect()

    def get_stage_docs(stage_name):
        return [(row.doc_id, row.text) for row in stage_outputs[stage_name]]

    assert (
        0.7 * len(rows)
        < len(get_stage_docs("language"))
        <= len(get_stage_docs("quality"))
        < len(rows)
    )
    groups = cluster_brute_force(get_stage_docs("language"), SimilarityConfig(5, 80))
    deduplicated_ids = [doc_id for doc_id, _ in get_stage_docs("near_duplicates")]
    assert sorted(
        set(docs) & {component_id for _, _, component_id in groups}
    ) == sorted(filter(docs.__contains__, deduplicated_ids))
    assert any(
        find_reference_spans(text) for _, text in get_stage_docs("near_duplicates")
    )
    assert not any(
        find_reference_spans(text) for _, text in get_stage_docs("personal_data")
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs["personal_data"])
    assert to_multiset(
        [(row.doc_id,) for row in stage_outputs["packing"] if row.piece == 0]
    ) == to_multiset(list(zip(deduplicated_ids)))


def test_pipeline_packing_stage_preserves_all_tokens(spark, folder, docs):
    packed_df = corpus_pipeline.pack_sequences(
        spark, queries.read_table(spark, folder, "documents"), folder
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    token_ids = encode_documents(queries.BYTE_TOKENIZER, docs, queries.PACKED_END_ID)
    assert sum(map(len, sequences.values())) == sum(map(len, token_ids.values()))
    for row in packed_df.collect():
        expected = token_ids[row.doc_id][row.start : row.start + row.length]
        assert np.array_equal(
            sequences[row.sequence_id][row.offset : row.offset + row.length], expected
        )
        assert row.ids_crc32 == zlib.crc32(expected)


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for table_name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{folder}/{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
