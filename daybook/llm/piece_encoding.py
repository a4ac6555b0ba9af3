"""Distributed SentencePiece encoding and decoding. Encoding uses a max-plus parallel scan.

Large documents are split into chunks and repartitioned across all tasks. Each chunk yields a transfer matrix.
Only these matrices are grouped to resolve the boundary states, after which each chunk is encoded independently.
A document that fits in one chunk has no boundaries to resolve, so it is encoded without a shuffle.
"""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from daybook.llm.batches import Columns, map_slices, lengths_to_offsets
from daybook.llm.corpus import KEY_TYPE, to_keyed_texts, read_corpus_table
from daybook.llm.max_plus import (
    best_boundaries,
    best_paths,
    boundary_states,
    transfer_matrix,
)
from daybook.llm.piece_model import PieceModel, load_model
from daybook.llm.words import to_strings
from daybook.runtime import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 15
# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
SLICE_BYTES = 6 << 20
ENCODED_SCHEMA = f"doc {KEY_TYPE}, ids array<int>"


class PieceCodec:
    """Encoder and decoder for the model file at ``path``, which defaults to the one in ``$TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors need no local copy. ``chunk_chars`` limits the
    text in one unit of work. With a BPE model the ids match the SentencePiece library; with a unigram model
    they may differ where the library's single-precision scores cannot distinguish two paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        serialized = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        if chunk_chars < load_model(serialized).longest:
            raise ValueError("a chunk must be at least as long as the longest piece")
        self._model = spark.sparkContext.broadcast(serialized)
        self._chunk_chars = chunk_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, the token ``ids`` of its full text, and its ``text_hash``.

        Null and empty texts produce no ids. Duplicate rows and rows with a null ``doc_id`` are preserved.
        Special token names are treated as plain text. Out-of-vocabulary characters fall back to bytes, or
        to the unknown id if the model has no byte pieces.
        """
        small_docs, large_docs = self._by_size(docs)
        encoded = self._map(small_docs, _encode_texts, ENCODED_SCHEMA).unionByName(
            self._scan(large_docs)
        )
        return encoded.select(
            col("doc.id").alias("doc_id"), "ids", col("doc.digest").alias("text_hash")
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

        Null ``ids`` decode to an empty string, control ids are skipped, and out-of-range ids decode as the unknown
        piece. The round trip is lossless unless the model normalizes text; "▁" always decodes to a space.
        """
        rows = encoded.select(struct("*").dropFields("text").alias("row"))
        decoded = self._map(
            rows, _decode, f"{rows.schema.toNullable().toDDL()}, text string"
        )
        return decoded.select("row.*", "text")

    def round_trips(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and whether they decode to its text (``round_trip``)."""
        small_docs, large_docs = self._by_size(docs)
        # Encode and decode in one step so that each task needs one Python worker instead of two.
        decoded = self._map(
            small_docs, _encode_and_decode, f"{ENCODED_SCHEMA}, text string"
        )
        return decoded.unionByName(self.decode(self._scan(large_docs))).select(
            col("doc.id").alias("doc_id"),
            size("ids").cast("long").alias("n_tokens"),
            "ids",
            (xxhash64("text") == col("doc.digest")).alias("round_trip"),
        )

    def _by_size(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        texts = to_keyed_texts(docs)
        is_large = length("text") > self._chunk_chars
        return texts.filter(~is_large), texts.filter(is_large)

    def _scan(self, large_docs: DataFrame) -> DataFrame:
        indexed = large_docs.withColumns(
            {"row": monotonically_increasing_id(), "step": lit(self._chunk_chars)}
        )
        key_schema = f"doc {KEY_TYPE}, row long, chunk int"
        chunks = materialize(
            self._map(
                indexed,
                _split_into_chunks,
                f"{key_schema}, text string, begin int, end int",
            ),
            "chunks",
        )
        chunks = chunks.repartition("row", "chunk")

        matrices = self._map(
            chunks,
            _compute_transfer_matrices,
            "row long, chunk int, entries int, matrix array<double>",
        )
        sorted_matrices = sort_array(collect_list(struct("chunk", "entries", "matrix")))
        matrix_chains = matrices.groupBy("row").agg(sorted_matrices.alias("chain"))
        boundaries = self._map(
            matrix_chains, _settle, "row long, chunk int, entry int, exit int"
        )

        encoded = self._map(
            chunks.join(boundaries, ["row", "chunk"]),
            _encode_chunks,
            f"{key_schema}, ids array<int>",
        )
        ids = flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"])
        return encoded.groupBy("row", "doc").agg(ids.alias("ids")).drop("row")

    def _map(
        self,
        rows: DataFrame,
        func: Callable[[PieceModel, pa.RecordBatch], Columns],
        schema: str,
    ):
        model = self._model
        return map_slices(
            rows,
            lambda batch: func(load_model(model.value), batch),
            schema,
            SLICE_BYTES,
        )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return PieceCodec(spark).round_trips(read_corpus_table(spark, data_dir))


def _encode_texts(model: PieceModel, rows: pa.RecordBatch) -> Columns:
    return {
        "doc": rows["doc"],
        "ids": best_paths(model, list(map(model.normalize, to_strings(rows["text"])))),
    }


def _split_into_chunks(model: PieceModel, rows: pa.RecordBatch) -> Columns:
    """Split normalized text into chunks, with enough overlap to cover any piece that crosses a boundary."""
    chunks = []
    for row_idx, (text, step) in enumerate(
        zip(to_strings(rows["text"]), rows["step"].to_pylist())
    ):
        text = model.normalize(text)
        for chunk_idx, begin in enumerate(range(0, len(text) or 1, step)):
            start = max(begin - model.longest, 0)
            end = min(begin + step, len(text))
            chunks.append(
                (
                    row_idx,
                    chunk_idx,
                    text[start : end + model.longest],
                    begin - start,
                    end - start,
                )
            )
    row_indices, *chunk_cols = map(list, zip(*chunks))
    key_cols = {name: rows[name].take(row_indices) for name in ("doc", "row")}
    return key_cols | dict(zip(("chunk", "text", "begin", "end"), chunk_cols))


def _compute_transfer_matrices(model: PieceModel, chunks: pa.RecordBatch) -> Columns:
    matrices = [
        transfer_matrix(model, **chunk)
        for chunk in chunks.select(["text", "begin", "end"]).to_pylist()
    ]
    matrix_cols = {
        "entries": [len(matrix) for matrix in matrices],
        "matrix": [matrix.ravel() for matrix in matrices],
    }
    return {"row": chunks["row"], "chunk": chunks["chunk"], **matrix_cols}


def _settle(_: PieceModel, matrix_chains: pa.RecordBatch) -> Columns:
    boundaries = []
    for row, chain in zip(matrix_chains["row"].to_pylist(), matrix_chains["chain"]):
        matrices = [
            item["matrix"].values.to_numpy().reshape(item["entries"].as_py(), -1)
            for item in chain
        ]
        states = best_boundaries(matrices)
        boundaries += [
            (row, chunk, states[chunk], states[chunk + 1])
            for chunk in range(len(matrices))
        ]
    return dict(zip(("row", "chunk", "entry", "exit"), zip(*boundaries)))


def _encode_chunks(model: PieceModel, chunks: pa.RecordBatch) -> Columns:
    def trim_to_boundaries(chunk: dict) -> str:
        start = boundary_states(model, chunk["text"], chunk["begin"])[
            chunk["entry"]
        ].end
        return chunk["text"][
            start : boundary_states(model, chunk["text"], chunk["end"])[
                chunk["exit"]
            ].end
        ]

    ids = best_paths(model, [trim_to_boundaries(chunk) for chunk in chunks.to_pylist()])
    return {
        "doc": chunks["doc"],
        "row": chunks["row"],
        "chunk": chunks["chunk"],
        "ids": ids,
    }


def _encode_and_decode(model: PieceModel, rows: pa.RecordBatch) -> Columns:
    encoded = _encode_texts(model, rows)
    return {**encoded, "text": _decode_id_lists(model, encoded["ids"])}


def _decode(model: PieceModel, rows: pa.RecordBatch) -> Columns:
    return {
        "row": rows["row"],
        "text": _decode_id_lists(model, rows["row"].field("ids")),
    }


def _decode_id_lists(model: PieceModel, id_lists: pa.ListArray) -> list[str]:
    ids = id_lists.flatten().fill_null(model.unknown)
    lengths = id_lists.value_lengths().fill_null(0)
    return model.decode(ids.to_numpy(), lengths_to_offsets(lengths.to_numpy()))
